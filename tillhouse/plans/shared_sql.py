"""DuckDB SQL fragments shared by several job modules."""

CHECKOUTS = "(SELECT DISTINCT ON (transaction_id) * FROM pos_transactions)"
ALERTS = "(SELECT DISTINCT * FROM anomaly_alerts)"
EVENTS = "(SELECT *, CASE WHEN json_valid(content) THEN content END AS doc FROM agent_events)"
CURRENT_STOCK = """(
    SELECT *, coalesce(shelf_qty, 0)::BIGINT + coalesce(backroom_qty, 0) AS on_hand FROM store_inventory
    QUALIFY row_number() OVER (PARTITION BY store_id, item_id ORDER BY snapshot_id DESC) = 1)"""


def utc_date(timestamp: str) -> str:
    """Build an expression that converts a timestamp to its UTC date."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def json_string(path: str, doc: str = "doc") -> str:
    """Build an expression that extracts the JSON value at ``path``, or null if it is not a string."""
    return f"CASE WHEN json_type({doc}, '$.{path}') = 'VARCHAR' THEN json_extract_string({doc}, '$.{path}') END"


def json_boolean(path: str, doc: str = "doc") -> str:
    """Build an expression that extracts the JSON value at ``path``, or null if it is not a boolean."""
    return f"""CASE WHEN json_type({doc}, '$.{path}') = 'BOOLEAN'
        THEN json_extract_string({doc}, '$.{path}') = 'true' END"""


def json_number(path: str, doc: str = "doc", sql_type: str = "DOUBLE") -> str:
    """Build an expression that extracts the JSON value at ``path``, or null if it is not a number."""
    return f"""CASE WHEN json_type({doc}, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(json_extract_string({doc}, '$.{path}') AS {sql_type}) END"""


def json_integer(path: str, doc: str = "doc") -> str:
    """Build an expression that extracts the JSON value at ``path``, or null if it is not a whole number."""
    return f"CASE WHEN {json_number(path, doc)} % 1 = 0 THEN {json_number(path, doc, 'BIGINT')} END"


def divide_half_up(numerator: str, denominator: str, scale: int) -> str:
    """Build an expression that divides a non-negative integer by a positive one, with exact half-up rounding."""
    return f"((2 * {10**scale} * ({numerator}) + ({denominator})) // nullif(2 * ({denominator}), 0) / {10**scale})"
