"""DuckDB SQL equivalents of the upload jobs in ``ingest``."""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_COLUMN_FORMATS = {
    "id": ("BIGINT", r"[+-]?\d+"),
    "date": ("DATE", r"\d{4}-\d\d-\d\d"),
    "store_nbr": ("BIGINT", r"[+-]?\d+"),
    "family": ("VARCHAR", "(?s).*"),
    "sales": ("DOUBLE", r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"),
    "onpromotion": ("INT", r"[+-]?\d+"),
}
_HEADER_IS_VALID = " AND ".join(
    f"len(list_filter(header, lambda name: name = '{name}')) = 1"
    for name in _COLUMN_FORMATS
)
_RAW_TEXT_COLUMNS = ", ".join(
    f"texts[list_position(header, '{name}')] AS {name}_text" for name in _COLUMN_FORMATS
)
_TYPED_COLUMNS = ", ".join(
    f"IF(regexp_full_match({name}_text, '{pattern}'), TRY_CAST({name}_text AS {sql_type}), NULL) AS {name}"
    for name, (sql_type, pattern) in _COLUMN_FORMATS.items()
)
_HAS_INVALID_VALUE = " OR ".join(
    f"({name}_text IS NOT NULL AND {name} IS NULL)" for name in _COLUMN_FORMATS
)

# One row per line of each uploaded file, with its parsed values and validation outcome (the `fate` column).
UPLOAD_LINES = rf"""(
    WITH files AS (
        SELECT *, regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS all_lines
        FROM inbound_files
    ), numbered AS (
        SELECT file_id, arrived_at, unnest(all_lines) AS line, generate_subscripts(all_lines, 1)::INT AS line_no
        FROM files
    ), split AS (
        SELECT *, IF(
            regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*'),
            list_transform(regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1),
                           lambda field: IF(field LIKE '"%', replace(field[2:-2], '""', '"'), field)),
            NULL) AS fields
        FROM numbered
    ), headed AS (
        SELECT *, list_transform(
            fields, lambda field: IF(field IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL'), NULL, field)
        ) AS texts, coalesce({_HEADER_IS_VALID}, false) AS good_header
        FROM split JOIN (SELECT file_id, fields AS header FROM split WHERE line_no = 1) USING (file_id)
    ), typed AS (SELECT *, {_TYPED_COLUMNS} FROM (SELECT *, {_RAW_TEXT_COLUMNS} FROM headed))
    SELECT *, CASE
        WHEN line_no = 1 OR line = '' THEN NULL
        WHEN NOT good_header THEN 'bad_header'
        WHEN len(fields) IS DISTINCT FROM len(header) THEN 'bad_shape'
        WHEN id_text || date_text || store_nbr_text || family_text IS NULL THEN 'missing_key'
        WHEN {_HAS_INVALID_VALUE} OR isinf(sales) OR year(date) < 1 THEN 'bad_value'
        ELSE 'accepted' END AS fate
    FROM typed
)"""

INBOUND_CSV_INGEST = f"SELECT file_id, line_no, {', '.join(_COLUMN_FORMATS)} FROM {UPLOAD_LINES} WHERE fate = 'accepted'"

_LINE_OUTCOMES = ("bad_header", "bad_shape", "missing_key", "bad_value", "accepted")

INBOUND_CSV_AUDIT = f"""
WITH files AS (
    SELECT file_id, file_name, (
        SELECT min(file_id) FROM inbound_files AS other
        WHERE other.content = sent.content AND other.file_id < sent.file_id
    ) AS copy_of
    FROM inbound_files AS sent
)
SELECT file_id, file_name,
       CASE WHEN count(nullif(line, '')) = 0 THEN 'empty' WHEN bool_and(good_header) THEN 'ok'
            ELSE 'bad_header' END AS status,
       count(fate) AS data_lines,
       {", ".join(f"count(*) FILTER (fate = '{outcome}') AS {outcome}_lines" for outcome in _LINE_OUTCOMES)}, copy_of
FROM files LEFT JOIN {UPLOAD_LINES} USING (file_id) GROUP BY ALL
"""
