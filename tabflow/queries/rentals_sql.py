"""SQL fragments and helpers shared by the DuckDB reference queries."""

DATA_COLUMNS = "datetime season weather daytype temp atemp humidity windspeed casual registered count".split()
TEXTS = DATA_COLUMNS[:4]
NUMBERS = DATA_COLUMNS[4:]
CATEGORIES = DATA_COLUMNS[1:4]
READINGS = DATA_COLUMNS[4:8]
LIST_COLUMNS = [*DATA_COLUMNS[:8], "count"]

TRAIN = "(SELECT * FROM rental_examples WHERE split = 'train')"
TEST = "(SELECT * FROM rental_examples WHERE split = 'test' AND count IS NOT NULL)"
BASELINE = f"(SELECT * FROM {TRAIN} WHERE data_version = (SELECT min(data_version) FROM {TRAIN}))"
DEFAULT_MODEL = """(SELECT * FROM saved_models WHERE deployed_at IS NOT NULL
    ORDER BY deployed_at DESC, model_id DESC LIMIT 1)"""

RMSE = "sqrt(avg((prediction - count) ** 2))"
MAE = "avg(abs(prediction - count))"
METRICS = f"""count(*) AS example_count, avg(count) AS label_mean, avg(prediction) AS prediction_mean,
    avg((prediction - count) ** 2) AS average_loss, {RMSE} AS rmse, {MAE} AS mae"""


def each(template: str, columns: list[str], separator: str = " UNION ALL ") -> str:
    """Substitute each column name for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in columns)


def texts(source: str, columns: list[str]) -> str:
    """Build a subquery that unpivots string columns of ``source`` into ``feature`` and ``value``."""
    return (
        "(" + each(f"SELECT *, '@' AS feature, @ AS value FROM {source}", columns) + ")"
    )


def numbers(source: str, columns: list[str]) -> str:
    """Build a subquery that unpivots numeric columns into ``feature``, ``value`` and ``x`` (the value if finite)."""
    select = "SELECT *, '@' AS feature, @::DOUBLE AS value, IF(isfinite(value), value, NULL) AS x"
    return "(" + each(f"{select} FROM {source}", columns) + ")"


def category_frequencies_sql(source: str, group_by: str = "") -> str:
    """Build SQL for each category value's count ``n`` and ``share``. ``group_by``, if set, must end in a comma."""
    return f"""(SELECT {group_by} feature, value, count(*) AS n,
        count(*) / sum(count(*)) OVER (PARTITION BY {group_by} feature) AS share
        FROM {texts(source, CATEGORIES)} WHERE value IS NOT NULL GROUP BY {group_by} feature, value)"""


def distance(current: str, baseline: str) -> str:
    """Build SQL for the L-infinity distance between two frequency distributions; null if either is empty."""
    return f"""(SELECT IF(count(a) > 0 AND count(b) > 0,
        round(max(abs(coalesce(a, 0) - coalesce(b, 0))), 9), NULL)
        FROM (SELECT max(a) AS a, max(b) AS b FROM (
            SELECT value, share AS a, NULL AS b FROM {current}
            UNION ALL SELECT value, NULL, share FROM {baseline}) GROUP BY value))"""


def slice_name(name: str) -> str:
    return f"coalesce('{name}:' || {name}, '{name}')"


def explode_slices_sql(source: str) -> str:
    """Build a subquery that explodes each row of ``source`` into one row per ``slice`` it belongs to."""
    return f"(SELECT *, unnest(['Overall', {', '.join(map(slice_name, CATEGORIES))}]) AS slice FROM {source})"


def scoring_cte(input_sql: str) -> str:
    """Build a WITH clause defining ``scored``: the rows of ``input_sql``, each with the
    ``prediction`` from the saved model identified by its ``model_id``.
    """
    scaled_sql = ", ".join(
        f"IF(isfinite({name}::DOUBLE), ({name} - means[{n}]) / IF(stds[{n}] = 0, 1, stds[{n}]), 0)"
        for n, name in enumerate(READINGS, 1)
    )
    one_hot_sql = each(
        "list_transform(@_vocab, lambda v: IF(v = @, 1, 0)::DOUBLE)", CATEGORIES, " || "
    )
    return f"""WITH RECURSIVE
    pairs AS MATERIALIZED (SELECT *, row_number() OVER () AS pair FROM ({input_sql})),
    units AS MATERIALIZED (
        SELECT model_id, depth, unit, is_last, layer.bias[unit] AS bias,
               list_transform(layer.weights, lambda w: w[unit]) AS weights
        FROM (SELECT *, generate_subscripts(layer.bias, 1) AS unit, depth = depths AS is_last
              FROM (SELECT model_id, len(layers) AS depths, unnest(layers) AS layer,
                           generate_subscripts(layers, 1) AS depth FROM saved_models))),
    signals AS (
        SELECT pair, model_id, 0::BIGINT AS depth, false AS is_last, [{scaled_sql}] || {one_hot_sql} AS signal
        FROM pairs JOIN saved_models USING (model_id)
        UNION ALL
        SELECT pair, model_id, depth, is_last, list(IF(is_last, total, greatest(total, 0)) ORDER BY unit)
        FROM (SELECT s.pair, u.model_id, u.depth, u.is_last, u.unit,
                     u.bias + list_inner_product(s.signal, u.weights) AS total
              FROM signals s JOIN units u ON u.model_id = s.model_id AND u.depth = s.depth + 1)
        GROUP BY pair, model_id, depth, is_last),
    scored AS MATERIALIZED (
        SELECT * FROM pairs
        LEFT JOIN (SELECT pair, signal[1] AS prediction FROM signals WHERE is_last) USING (pair))"""


def default_scoring_cte(source: str) -> str:
    return scoring_cte(f"SELECT r.*, m.model_id FROM {source} r, {DEFAULT_MODEL} m")
