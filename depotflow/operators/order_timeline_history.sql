-- Each order's timeline entries, oldest first, ties by timeline id.
SELECT order_id, CAST(COUNT(*) AS BIGINT) AS entry_count,
       list({'timeline_id': timeline_id, 'action_type': action_type, 'message': message, 'note': note,
             'action_by_name': action_by_name, 'created_at': created_at}
            ORDER BY created_at, timeline_id) AS entries
FROM order_timeline
GROUP BY order_id
