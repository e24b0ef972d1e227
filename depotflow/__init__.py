"""depotflow: order management and warehouse inventory analytics on Apache Spark.

The package rebuilds the data work of a distributor's order and stock backend as
Spark DataFrame jobs: sales and backlog reports, role-scoped order and customer
views, replay of the order lifecycle from a command log, stock reconciliation
from barcode scans, and an audit log built from captured API calls.

Layout:
    sources    declared schemas, table loading, snapshot and upsert sinks
    functions  reusable column expressions and skew-safe window helpers
    operators  one module per business area; each query is a function
    plans      jobs that read tables, run operators and publish results
    streaming  Structured Streaming versions of the continuous paths
"""

from depotflow.session import build_session, scratch_root
from depotflow.sources.tables import Tables, load_tables

__all__ = ["Tables", "build_session", "load_tables", "scratch_root"]
