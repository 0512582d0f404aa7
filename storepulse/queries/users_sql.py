"""Independent SQL statements (DuckDB dialect) of the user-table queries."""

KEYSET_PAGE_SQL = """
WITH k AS (SELECT DISTINCT id FROM user_accounts WHERE id > 0 ORDER BY id LIMIT 25)
SELECT u.id, u.name, u.email, (SELECT MAX(id) FROM k) AS next_after FROM user_accounts u JOIN k ON k.id = u.id
"""

NORMALIZE_USERS_SQL = "SELECT id, name, email, CAST(id AS VARCHAR) AS event_id FROM user_accounts"

PUBLISH_USERS_JSON_SQL = """
SELECT 'queue_a' AS subscriber, id,
  to_json(struct_pack(id := id, name := name, email := email, event_id := CAST(id AS VARCHAR)))::VARCHAR AS json
FROM user_accounts
"""

# One row per id; of its rows, the smallest name then email, NULLs last.
USERS_COPY_DEDUP_SQL = """
SELECT DISTINCT ON (id) id, name, email, CAST(id AS VARCHAR) AS event_id
FROM user_accounts WHERE id IS NOT NULL
ORDER BY id, name NULLS LAST, email NULLS LAST
"""

USERS_KEYSET_COPY_SQL = """
SELECT DISTINCT ON (id) id, name, email, CAST(id AS VARCHAR) AS event_id
FROM user_accounts WHERE id > 0
ORDER BY id, name NULLS LAST, email NULLS LAST
"""
