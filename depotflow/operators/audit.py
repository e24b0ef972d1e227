"""The audit log built from captured API calls, and the session data it needs.

Every captured call (``http_exchanges``) becomes at most one audit row keyed
by its arrival ``seq``. Retried deliveries share a seq and count once. Users are
resolved through bearer sessions rebuilt from login and logout calls, so a call
belongs to the user whose session was valid at the call's own capture time,
however late it arrived.

All per-call columns are plain column expressions over one scan of the calls,
so the audit log is one projection plus one join with the session table.
Python runs only for the few bodies Spark's JSON functions cannot render.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.json_text import member_text_udf, normalized_body_udf, status_message_udf
from depotflow.functions.prefix import next_in_order
from depotflow.sources.tables import Tables, load_tables

SKIPPED_PREFIX = "/uploads/products/"
SKIPPED_PATH = "/favicon.ico"
BEARER = "Bearer "
#: The escape of a character's half; Python tells whether the other half follows.
HALF_CHARACTER = r"\\u[dD][89a-fA-F]"
DEFAULT_VERSION = "1.2"
DEFAULT_APP_URL = "https://apps.example.test/latest"


def distinct_calls(calls: DataFrame, *columns: str) -> DataFrame:
    """One row per seq (rows sharing a seq are copies of one delivery), with the given columns.

    Projecting first keeps the deduplicating sort as narrow as the caller needs.
    """
    if columns:
        calls = calls.select("seq", *[c for c in columns if c != "seq"])
    return calls.dropDuplicates(["seq"])


def url_path(url: str = "url") -> Column:
    """The path part of a captured url (without the query string)."""
    return F.split_part(F.col(url), F.lit("?"), F.lit(1))


def json_value(text: str) -> Column:
    return F.try_parse_json(F.col(text))


def is_json_object(text: str) -> Column:
    return F.coalesce(F.schema_of_variant(json_value(text)).startswith("OBJECT"), F.lit(False))


def as_json_string(text: Column) -> Column:
    """Text written as a JSON string literal (quotes and escapes added)."""
    wrapped = F.to_json(F.array(text))
    return F.substring(wrapped, F.lit(2), F.length(wrapped) - 2)


def request_body_column() -> Column:
    """The JSON text the audit log stores for a request body, passwords masked.

    JSON bodies are re-serialised; other text is stored as a JSON string and
    multipart uploads as the string "FILE UPLOAD". Bodies that may hold a
    password, or that Spark's strict parser refuses, go to the Python helper.
    """
    content = F.coalesce(F.col("content_type"), F.lit(""))
    body = F.col("body")
    parsed = json_value("body")
    huge_number = body.rlike(r"[0-9][eE][+]?[0-9]{3}")  # Spark would store it as the text "Infinity"
    needs_python = parsed.isNull() | body.contains("password") | body.contains("\\u") | huge_number
    is_json = content.contains("application/json")
    return (F.when(is_json & needs_python, normalized_body_udf(F.when(is_json & needs_python, body)))
            .when(is_json, F.to_json(parsed))
            .when(content.contains("multipart/form-data"), F.lit('"FILE UPLOAD"'))
            .otherwise(as_json_string(body)))


def status_message_column() -> Column:
    """The audit log's short status message derived from the response body."""
    text = F.col("response_body")
    parsed = json_value("response_body")
    obj = is_json_object("response_body")
    message_is_object = F.coalesce(
        F.schema_of_variant(F.variant_get(parsed, "$.message", "variant")).startswith("OBJECT"), F.lit(False))
    has_detail = F.coalesce(F.array_contains(F.json_object_keys(text), "detail"), F.lit(False))
    msg_type = F.schema_of_variant(F.variant_get(parsed, "$.message.msg", "variant"))
    msg = F.when(msg_type == "STRING", F.variant_get(parsed, "$.message.msg", "string")).otherwise(
        F.get_json_object(text, "$.message.msg"))
    detail_type = F.schema_of_variant(F.variant_get(parsed, "$.detail", "variant"))
    detail = F.when(detail_type == "STRING", F.variant_get(parsed, "$.detail", "string")).otherwise(
        F.get_json_object(text, "$.detail"))
    half = text.rlike(HALF_CHARACTER)
    simple = obj & (message_is_object | has_detail) & ~half
    python = status_message_udf(F.when(~simple, text))
    return (F.when(simple & message_is_object, msg)
            .when(simple, F.coalesce(detail, F.lit("null")))
            .otherwise(python))


def query_parameter(name: str) -> Column:
    """First value of a query-string parameter, percent-decoded where the text allows.

    Read with a pattern rather than a URL parser, so a stray '%' elsewhere in
    the query does not hide the other parameters.
    """
    query = F.regexp_extract(F.col("url"), r"^[^?]*\?(.*)$", 1)
    pattern = rf"(?:^|&){name}=([^&]*)"
    raw = F.when(query.rlike(pattern), F.regexp_extract(query, pattern, 1))
    return F.coalesce(F.try_url_decode(raw), raw)


def json_member_text(body: str, name: str) -> Column:
    """A JSON object's own member: text as it is, a number with the digits it was written with.

    Spark's JSON functions rewrite numbers (28.6100 becomes 28.61), so the
    digits are taken from the body. Where the name stands there more than once,
    a nested object may have it too, and Python finds the right one.
    """
    text = F.col(body)
    value = F.get_json_object(text, f"$.{name}")
    number = F.regexp_extract(text, rf'"{name}"\s*:\s*(-?[0-9][-+.0-9eE]*)', 1)
    several = F.regexp_count(text, F.lit(f'"{name}"')) > 1
    python = member_text_udf(F.when(several & is_json_object(body), text), F.lit(name))
    return F.when(several, python).when(value.isNotNull() & (number != ""), number).otherwise(value)


def geo_columns() -> tuple[Column, Column]:
    """Latitude and longitude from the query string (GET), a JSON object body or form fields."""
    content = F.coalesce(F.col("content_type"), F.lit(""))
    json_obj = content.contains("application/json") & is_json_object("body")
    multipart = content.contains("multipart/form-data")

    def pick(name: str) -> Column:
        return (F.when(F.col("method") == "GET", query_parameter(name))
                .when(json_obj, json_member_text("body", name))
                .when(multipart, F.try_element_at(F.col("form"), F.lit(name))))
    return pick("latitude").alias("latitude"), pick("longitude").alias("longitude")


EVENT_COLUMNS = ("login_session_id", "login_mobile", "device_token", "logout_session_id")


def session_event_columns() -> list[Column]:
    """Login and logout fields of a call, NULL for other calls.

    A login is a successful ``POST /login/`` whose response carries a bearer
    access token; a logout is a ``/logout/`` call with a bearer header.
    """
    path = url_path()
    token = F.get_json_object(F.col("response_body"), "$.message.data.access_token")
    is_login = ((path == "/login/") & (F.col("method") == "POST") & (F.col("response_status") == 200)
                & F.coalesce(token.startswith(BEARER), F.lit(False)))
    auth = F.col("authorization")
    is_logout = (path == "/logout/") & F.coalesce(auth.startswith(BEARER), F.lit(False))
    return [
        F.when(is_login, token.substr(F.lit(len(BEARER) + 1), F.length(token))).alias("login_session_id"),
        F.when(is_login, F.get_json_object(F.col("response_body"), "$.message.data.user_data.mobile_number"))
        .alias("login_mobile"),
        F.when(is_login, F.get_json_object(F.col("body"), "$.device_token")).alias("device_token"),
        F.when(is_logout, auth.substr(F.lit(len(BEARER) + 1), F.length(auth))).alias("logout_session_id")]


def session_events(calls: DataFrame) -> DataFrame:
    """Login and logout events, once per seq, from raw (possibly repeated) calls.

    Only login and logout paths are kept before deduplicating, so the sort
    that removes repeated deliveries covers a small slice of the calls.
    """
    path = url_path()
    candidates = calls.filter(path.isin("/login/", "/logout/"))
    events = candidates.select("seq", "captured_at", *session_event_columns())
    events = events.filter(F.col("login_session_id").isNotNull() | F.col("logout_session_id").isNotNull())
    return events.dropDuplicates(["seq"])


def sessions_from_events(events: DataFrame) -> DataFrame:
    """One row per login: the session's validity period and current status.

    A session ends at the user's next login or at its first logout while still
    valid, whichever comes first, in (captured_at, seq) order.
    """
    logins = events.filter(F.col("login_session_id").isNotNull()).select(
        F.col("login_session_id").alias("session_id"), F.col("login_mobile").alias("mobile_number"),
        F.col("captured_at").alias("valid_from"), F.col("seq").alias("login_seq"))
    logins = next_in_order(logins, ["mobile_number"], "valid_from", "login_seq", "valid_from", "next_login")
    logouts = events.filter(F.col("logout_session_id").isNotNull()).select(
        F.col("logout_session_id").alias("session_id"), F.col("captured_at").alias("logout_at"),
        F.col("seq").alias("logout_seq"))
    after_login = ((F.col("logout_at") > F.col("valid_from"))
                   | ((F.col("logout_at") == F.col("valid_from")) & (F.col("logout_seq") > F.col("login_seq"))))
    first_logout = (logins.select("session_id", "valid_from", "login_seq")
                    .join(logouts, "session_id").filter(after_login)
                    .groupBy("session_id", "login_seq").agg(F.min("logout_at").alias("logout_at")))
    ended = F.least(F.col("next_login"), F.col("logout_at"))
    return (logins.join(first_logout, ["session_id", "login_seq"], "left")
            .select("session_id", "mobile_number",
                    F.when(ended.isNull(), F.lit("valid")).otherwise(F.lit("invalid")).alias("status"),
                    "valid_from", ended.alias("valid_to")))


def session_state_from(t: Tables) -> DataFrame:
    """User sessions rebuilt from login and logout calls."""
    return sessions_from_events(session_events(t.http_exchanges))


def devices_from_events(events: DataFrame) -> DataFrame:
    """Per user, the latest non-empty device token sent with a successful login."""
    logins = events.filter(F.col("login_session_id").isNotNull()
                           & F.col("device_token").isNotNull() & (F.col("device_token") != ""))
    latest = F.max_by(F.struct("device_token", "captured_at"), F.struct("captured_at", "seq"))
    return (logins.groupBy(F.col("login_mobile").alias("mobile_number")).agg(latest.alias("d"))
            .select("mobile_number", F.col("d.device_token").alias("device_token"),
                    F.col("d.captured_at").alias("updated_at")))


def device_registry_from(t: Tables) -> DataFrame:
    return devices_from_events(session_events(t.http_exchanges))


def bearer_session() -> Column:
    auth = F.col("authorization")
    return F.when(auth.startswith(BEARER), auth.substr(F.lit(len(BEARER) + 1), F.length(auth)))


def attribute(calls: DataFrame, sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Calls with the user of the session valid at capture time (NULLs when none).

    ``calls`` must carry ``seq``, ``captured_at`` and ``session_id``.
    """
    valid = (sessions.select("session_id", F.col("mobile_number").alias("s_mobile"), "valid_from", "valid_to")
             .join(users.select(F.col("mobile_number").alias("s_mobile"),
                                F.col("user_name").alias("s_name"), F.col("user_type").alias("s_type")),
                   "s_mobile"))
    on = ((calls.session_id == valid.session_id) & (valid.valid_from <= calls.captured_at)
          & (valid.valid_to.isNull() | (calls.captured_at <= valid.valid_to)))
    matched = calls.join(valid, on, "left").drop(valid.session_id)
    return (matched.withColumnRenamed("s_mobile", "user_mobile")
            .withColumnRenamed("s_name", "user_name").withColumnRenamed("s_type", "user_type")
            .drop("valid_from", "valid_to"))


def attribute_requests_from(t: Tables) -> DataFrame:
    """Each distinct call's user, through its bearer session at capture time."""
    sessions = sessions_from_events(session_events(t.http_exchanges))
    calls = distinct_calls(t.http_exchanges, "captured_at", "authorization")
    keyed = calls.select("seq", "captured_at", bearer_session().alias("session_id"))
    return attribute(keyed, sessions, t.users).select("seq", "user_mobile", "user_name", "user_type")


def normalize_request_bodies_from(t: Tables) -> DataFrame:
    calls = distinct_calls(t.http_exchanges, "content_type", "body")
    return calls.select("seq", request_body_column().alias("request_body"))


def extract_request_geo_from(t: Tables) -> DataFrame:
    calls = distinct_calls(t.http_exchanges, "method", "url", "content_type", "body", "form")
    return calls.select("seq", *geo_columns())


def extract_status_message_from(t: Tables) -> DataFrame:
    calls = distinct_calls(t.http_exchanges, "response_body")
    return calls.select("seq", status_message_column().alias("status_message"))


AUDIT_COLUMNS = ("log_id", "user_mobile", "user_name", "user_type", "endpoint", "method", "status_message",
                 "request_body", "response_status", "ip_address", "latitude", "longitude", "created_at",
                 "created_date")


def is_logged() -> Column:
    """Whether a call belongs in the log; requests for static files and the favicon don't."""
    return ~url_path().startswith(SKIPPED_PREFIX) & (url_path() != SKIPPED_PATH)


def logged_calls(calls: DataFrame) -> DataFrame:
    """Audit columns of calls that are logged, before user attribution.

    The login and logout
    fields are kept so that sessions can be rebuilt from the logged rows.
    """
    path = url_path()
    latitude, longitude = geo_columns()
    return calls.select(
        F.col("seq").alias("log_id"), "seq", "captured_at", bearer_session().alias("session_id"),
        path.alias("endpoint"), "method", status_message_column().alias("status_message"),
        request_body_column().alias("request_body"), "response_status", "ip_address", latitude, longitude,
        F.col("captured_at").alias("created_at"), F.to_date("captured_at").alias("created_date"),
        *session_event_columns())


def audit_rows(logged: DataFrame, sessions: DataFrame, users: DataFrame) -> DataFrame:
    return attribute(logged, sessions, users).select(*AUDIT_COLUMNS)


def audit_log_build_from(t: Tables, captured_from: str | None = None,
                         captured_before: str | None = None) -> DataFrame:
    """The audit log: one row per distinct logged call, with user, body, message, location and date.

    ``captured_from`` / ``captured_before`` limit the calls logged (not the
    sessions, which always come from every call); the bounds reach the
    Parquet scan as pushed filters.
    """
    sessions = sessions_from_events(session_events(t.http_exchanges))
    calls = t.http_exchanges
    if captured_from:
        calls = calls.filter(F.col("captured_at") >= F.lit(captured_from).cast("timestamp_ntz"))
    if captured_before:
        calls = calls.filter(F.col("captured_at") < F.lit(captured_before).cast("timestamp_ntz"))
    return audit_rows(logged_calls(distinct_calls(calls.filter(is_logged()))), sessions, t.users)


def search_audit_log_in(log: DataFrame, user: str = "", endpoint: str = "orders",
                        start: str | None = "2026-03-01", end: str | None = "2026-03-31") -> DataFrame:
    """Audit rows matching every given filter; empty text means no filter.

    ``endpoint`` matches anywhere in the path, case not mattering, with '%' and
    '_' acting as wildcards; dates are inclusive.
    """
    rows = log
    if user:
        rows = rows.filter(F.col("user_mobile") == user)
    if endpoint:
        rows = rows.filter(F.col("endpoint").ilike(f"%{endpoint}%"))
    if start:
        rows = rows.filter(F.col("created_date") >= F.lit(start).cast("date"))
    if end:
        rows = rows.filter(F.col("created_date") <= F.lit(end).cast("date"))
    return rows.select("log_id", "user_mobile", "endpoint", "method", "status_message", "response_status",
                       "created_at", "created_date")


def search_audit_log_from(t: Tables, user: str = "", endpoint: str = "orders",
                          start: str | None = "2026-03-01", end: str | None = "2026-03-31") -> DataFrame:
    """Search the audit log built from the calls; the date range prunes the call scan."""
    import datetime as dt

    before = (dt.date.fromisoformat(end) + dt.timedelta(days=1)).isoformat() if end else None
    return search_audit_log_in(audit_log_build_from(t, start, before), user, endpoint, start, end)


def search_published_audit_log(spark: SparkSession, root: str, user: str = "", endpoint: str = "orders",
                               start: str | None = "2026-03-01", end: str | None = "2026-03-31") -> DataFrame:
    """Search the audit log published by ``audit_log_job``; dates prune ``created_date`` partitions."""
    from depotflow.sources.snapshots import read_current

    return search_audit_log_in(read_current(spark, root, "api_logs"), user, endpoint, start, end)


def audit_log_detail_in(log: DataFrame, ids: DataFrame) -> DataFrame:
    """Audit rows whose log_id is in ``ids`` (column ``log_id``); unknown ids give nothing."""
    return (log.join(ids.select("log_id").distinct(), "log_id", "left_semi")
            .select(*log.columns))


def published_log_entries(spark: SparkSession, root: str, log_ids: list[int]) -> DataFrame:
    """These entries of the log that ``audit_log_job`` published; the ids reach the scan, which skips what can't hold them."""
    from depotflow.sources.snapshots import read_current

    return read_current(spark, root, "api_logs").filter(F.col("log_id").isin(log_ids))


def audit_log_detail(spark: SparkSession, location: str) -> DataFrame:
    """The audit rows that users asked to see, in full; each once, however often it was asked for."""
    t = load_tables(spark, location)
    asked = t.requests.filter(F.col("request_type") == "log").select("log_id")
    return audit_log_detail_in(audit_log_build_from(t), asked)


VERSION_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def client_version_check_from(t: Tables, version: str = DEFAULT_VERSION,
                              app_url: str = DEFAULT_APP_URL) -> DataFrame:
    """Answers to app version checks: update required when the client's version is newer.

    Versions compare as decimal numbers, so '1.10' equals 1.1; text that is
    not a number ('1.2.1', 'beta') gives NULL.
    """
    calls = distinct_calls(t.http_exchanges.filter(url_path() == "/version/check"), "body")
    parsed = json_value("body")
    is_string = F.schema_of_variant(F.variant_get(parsed, "$.version", "variant")) == "STRING"
    checks = calls.filter(is_json_object("body") & F.coalesce(is_string, F.lit(False))).select(
        "seq", F.variant_get(parsed, "$.version", "string").alias("version"))
    trimmed = F.trim(F.col("version"))
    number = F.when(trimmed.rlike(VERSION_NUMBER), trimmed.cast("double"))
    return checks.select("seq", "version", (number > F.lit(float(version))).alias("is_update_required"),
                         F.lit(app_url).alias("app_url"), F.lit(False).alias("is_sync_required"))


def daily_active_users_approx_in(log: DataFrame, sketch_bits: int = 12) -> DataFrame:
    """Approximate distinct signed-in users and exact calls per day and endpoint.

    Theta sketches, merged across partitions, count up to 2**sketch_bits users
    exactly and estimate beyond, so no group holds its whole set of users.
    """
    return (log.filter(F.col("user_mobile").isNotNull())
            .groupBy("created_date", "endpoint")
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("user_mobile", sketch_bits)).cast("double").alias("users_approx"),
                 F.count(F.lit(1)).alias("calls")))


def daily_active_users_approx_from(t: Tables) -> DataFrame:
    return daily_active_users_approx_in(audit_log_build_from(t))


def audit_failure_digest_in(log: DataFrame) -> DataFrame:
    """What fails, how often, since when and for how many users.

    One row per method, endpoint, status and message of responses that report
    an error. Users are counted after each one's calls are, so a user with
    many failures is one row by then.
    """
    what = ["method", "endpoint", "response_status", "status_message"]
    failed = log.filter(F.col("response_status") >= 400).withColumn("status_message", F.coalesce("status_message", F.lit("")))
    by_user = failed.groupBy(*what, "user_mobile").agg(F.count(F.lit(1)).alias("calls"), F.min("created_at").alias("first"), F.max("created_at").alias("last"))
    return by_user.groupBy(*what).agg(F.sum("calls").alias("failed_calls"), F.count("user_mobile").alias("users"),
                                      F.min("first").alias("first_failure"), F.max("last").alias("last_failure"))


# Entry points over stored tables.

def audit_failure_digest(spark: SparkSession, location: str) -> DataFrame:
    return audit_failure_digest_in(audit_log_build_from(load_tables(spark, location)))


def normalize_request_bodies(spark: SparkSession, location: str) -> DataFrame:
    return normalize_request_bodies_from(load_tables(spark, location))


def extract_request_geo(spark: SparkSession, location: str) -> DataFrame:
    return extract_request_geo_from(load_tables(spark, location))


def extract_status_message(spark: SparkSession, location: str) -> DataFrame:
    return extract_status_message_from(load_tables(spark, location))


def session_state(spark: SparkSession, location: str) -> DataFrame:
    return session_state_from(load_tables(spark, location))


def device_registry(spark: SparkSession, location: str) -> DataFrame:
    return device_registry_from(load_tables(spark, location))


def attribute_requests(spark: SparkSession, location: str) -> DataFrame:
    return attribute_requests_from(load_tables(spark, location))


def audit_log_build(spark: SparkSession, location: str) -> DataFrame:
    return audit_log_build_from(load_tables(spark, location))


def search_audit_log(spark: SparkSession, location: str, user: str = "", endpoint: str = "orders",
                     start: str | None = "2026-03-01", end: str | None = "2026-03-31") -> DataFrame:
    return search_audit_log_from(load_tables(spark, location), user, endpoint, start, end)


def client_version_check(spark: SparkSession, location: str) -> DataFrame:
    return client_version_check_from(load_tables(spark, location))


def daily_active_users_approx(spark: SparkSession, location: str) -> DataFrame:
    return daily_active_users_approx_from(load_tables(spark, location))
