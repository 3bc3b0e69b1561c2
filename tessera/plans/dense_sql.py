"""DuckDB SQL that scores a stored dense network, used to check the scoring jobs.

``dense_scores_sql`` evaluates the current version of a model key layer by
layer as joins of long-form inputs ``(id, i, v)`` with long-form weights
``(layer, o, i, v)`` and a sum per output, applying each layer's activation.
"""

from __future__ import annotations


def dense_scores_sql(model_key: str, n_layers: int, inputs_sql: str) -> str:
    """SQL with columns ``id, o, z``: the final outputs for every input id.
    ``inputs_sql`` yields ``id, i, v`` (0-based input index)."""
    ctes = [
        f"cur AS (SELECT w.* FROM model_weights w JOIN (SELECT model_key, max({{'s': saved_at, 'r': run_id}}) AS v "
        f"FROM model_weights GROUP BY model_key) c ON w.model_key = c.model_key AND w.saved_at = c.v.s "
        f"AND w.run_id = c.v.r WHERE w.model_key = '{model_key}')",
        "wl AS (SELECT layer, activation, pos // shape[2] AS o, pos % shape[2] AS i, v FROM "
        "(SELECT layer, activation, shape, unnest(data) AS v, unnest(range(len(data))) AS pos FROM cur "
        "WHERE param = 'weight'))",
        "bl AS (SELECT layer, o, v FROM (SELECT layer, unnest(data) AS v, unnest(range(len(data))) AS o "
        "FROM cur WHERE param = 'bias'))",
        f"h0 AS ({inputs_sql})",
    ]
    for k in range(n_layers):
        ctes.append(
            f"h{k + 1} AS (SELECT id, o AS i, CASE WHEN act = 'relu' THEN greatest(z, 0) "
            f"WHEN act = 'tanh' THEN tanh(z) ELSE z END AS v FROM ("
            f"SELECT x.id, wl.o, sum(x.v * wl.v) + any_value(b.v) AS z, any_value(wl.activation) AS act "
            f"FROM h{k} x JOIN wl ON wl.layer = {k} AND wl.i = x.i JOIN bl b ON b.layer = {k} AND b.o = wl.o "
            f"GROUP BY x.id, wl.o))")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT id, i AS o, v AS z FROM h{n_layers}"


def argmax_sql(scores_sql: str) -> str:
    """``id, predicted``: index of the largest output, the lowest on a tie."""
    return (f"SELECT id, CAST(o AS INTEGER) AS predicted FROM (SELECT id, o, row_number() OVER "
            f"(PARTITION BY id ORDER BY z DESC, o) AS rk FROM ({scores_sql})) WHERE rk = 1")


def features_long_sql(table_sql: str, id_col: str, features_col: str) -> str:
    """Long form of an array feature column, rows with any NULL feature left out."""
    return (f"SELECT id, i, v FROM (SELECT {id_col} AS id, unnest({features_col}) AS v, "
            f"unnest(range(len({features_col}))) AS i FROM ({table_sql}) "
            f"WHERE NOT list_contains(list_transform({features_col}, lambda q: q IS NULL), true))")
