"""DuckDB reference queries for the capture file jobs."""

from flowsentry.plans.common_sql import (
    CLEAN_FLOWS_CTE,
    CSV_FILES_CTE,
    IS_COMPLETE,
    MEASURE_COLUMNS,
    is_missing,
    number,
    normalize_whitespace,
)
from flowsentry.schema import FLOAT_MEASURES, MEASURES

_WINDOWS_1252 = [
    ord(bytes([code]).decode("cp1252", "ignore") or chr(code)) for code in range(256)
]

_CAPTURES_CTE = f"""decoded AS (
    SELECT source_file AS file, line_no, is_utf8,
           if(is_utf8, try(decode(raw_line)), array_to_string(list_transform(
               regexp_extract_all(regexp_replace(hex(raw_line), '^EFBBBF', ''), '..'),
               lambda code: chr({_WINDOWS_1252}[('0x' || code)::INT + 1])), '')) AS text
    FROM (SELECT *, bool_and(raw_line IS NULL OR try(decode(raw_line)) IS NOT NULL)
                        OVER (PARTITION BY source_file) AS is_utf8
          FROM capture_lines)
), {CSV_FILES_CTE}"""


def _label_expr(cell: str) -> str:
    return f"if({is_missing(cell)}, NULL, {normalize_whitespace(f"translate({cell}, chr(65533) || chr(8211) || chr(150), '---')")})"


def _measure_expr(name: str) -> str:
    cast_expr = (
        "x::FLOAT"
        if name in FLOAT_MEASURES
        else "if(x = round(x), try_cast(x AS BIGINT), NULL)"
    )
    return f"max({cast_expr}) FILTER (field_name = '{name}') AS {name}"


CONSOLIDATED_CTE = f"""{_CAPTURES_CTE}, places AS (
    SELECT file, field.field_name, list_position(names, field.name) AS place
    FROM (SELECT *, unnest((SELECT list(DISTINCT {{field_name: field_name, name: {normalize_whitespace("raw_name")}}}) FROM raw_layout))
                        AS field
          FROM headers)
), consolidated AS (
    SELECT row_number() OVER (ORDER BY file, row_no) AS flow_id, file AS source_file,
           {", ".join(map(_measure_expr, MEASURES))}, max({_label_expr("cell")}) FILTER (field_name = 'label') AS label
    FROM (SELECT file, row_no, field_name, cells[place] AS cell, {number("cell")} AS x
          FROM data_rows JOIN places USING (file))
    GROUP BY file, row_no)"""

CONSOLIDATE_CAPTURES = f"WITH {CONSOLIDATED_CTE} SELECT * FROM consolidated"

CAPTURE_FILE_AUDIT = f"""
WITH {_CAPTURES_CTE}, described AS (
    SELECT *, list_filter(range(1, len(names) + 1), lambda i: names[i] = 'Fwd Header Length') AS copies FROM headers)
SELECT file AS source_file, if(is_utf8, 'utf-8', 'windows-1252') AS file_encoding, len(names) AS n_columns,
       len(list_filter(names, lambda name, i: name <> raw_names[i])) AS n_untidy_names,
       list_sort(list_distinct(list_filter(names, lambda name, i: list_position(names, name) < i))) AS repeated_names,
       count(row_no) AS n_rows, n_blank_lines, count(*) FILTER (len(cells) <> len(names)) AS n_ragged_rows,
       if(len(copies) > 1, count(*) FILTER ({number("cells[copies[1]]")} IS DISTINCT FROM {number("cells[copies[2]]")}),
          NULL) AS n_copy_mismatches
FROM described JOIN (SELECT DISTINCT file, is_utf8 FROM decoded) USING (file) LEFT JOIN data_rows USING (file)
GROUP BY file, is_utf8, names, raw_names, copies, n_blank_lines
"""

LABEL_SPELLINGS = f"""
WITH {_CAPTURES_CTE}
SELECT raw_label, {_label_expr("raw_label")} AS label, count(*) AS n_rows, count(DISTINCT file) AS n_files
FROM (SELECT file, coalesce(cells[list_position(names, 'Label')], '') AS raw_label
      FROM data_rows JOIN headers USING (file))
GROUP BY raw_label
"""

MERGE_NEW_CAPTURES = f"""
WITH {CLEAN_FLOWS_CTE}, {CONSOLIDATED_CTE}, merged AS (
    SELECT min(source_file) AS final_file, min(source_file) FILTER (is_old) AS old_file, label
    FROM (SELECT *, true AS is_old FROM clean
          UNION ALL BY NAME SELECT * FROM consolidated WHERE {IS_COMPLETE} AND flow_duration >= 0)
    GROUP BY {MEASURE_COLUMNS}, label)
SELECT final_file AS source_file, label, count(*) AS n_records, count(*) FILTER (old_file IS NULL) AS n_inserted,
       count(*) FILTER (old_file <> final_file) AS n_moved
FROM merged GROUP BY final_file, label
"""
