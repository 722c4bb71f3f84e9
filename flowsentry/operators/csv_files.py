"""Parse multiple CSV files, each with its own header and encoding, from one DataFrame of lines.

Spark's CSV reader applies one header to all files, hides ragged rows and doesn't number rows, so
flow files are parsed here. The flow meter never quotes values, so by default every comma is a delimiter.
In ``quoted`` files, a double-quoted cell may contain commas but not line breaks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flowsentry.functions.cells import (
    cell_as_bigint,
    cell_as_double,
    split_csv_line,
    decode_windows_1252,
    strip_bom_and_cr,
    normalize_whitespace,
)
from flowsentry.functions.sql import literal, eval_once, over
from flowsentry.operators.frames import (
    broadcast_if_small,
    extend,
    materialise,
    aggregate_by,
)

PAGE_LINES = 65_536

_PLAIN_DECIMALS = r"\A[0-9.-]*+\z"


class CsvFiles:
    """The headers and data rows of a set of CSV files, each identified by the ``key`` column.

    A file's first non-blank line is its header; later non-blank lines are data rows. The unit of
    work is a page of consecutive lines, so a single large file is distributed across the cluster.
    An initial pass aggregates each page to determine its header and starting row number.
    """

    def __init__(
        self, paged_lines: DataFrame, key: str, quoted: bool, is_in_order: bool
    ):
        self.key = key
        self._quoted = quoted
        self._is_in_order = is_in_order
        # replace() and trim() work on bytes, so they are safe before the encoding is known.
        self._lines = extend(
            extend(paged_lines, content=strip_bom_and_cr("raw_line")),
            filled="coalesce(trim(replace(string(content), '\\t', ' ')) <> '', false)",
        )
        if is_in_order:
            # The ID only increments when evaluated, so non-blank lines get consecutive numbers.
            self._lines = extend(
                self._lines, line_no="IF(filled, monotonically_increasing_id(), NULL)"
            )
        self._pages = materialise(self._describe_pages())

    @classmethod
    def of_lines(cls, lines: DataFrame, key: str, quoted: bool = False) -> "CsvFiles":
        """Build from unordered rows of ``key``, line_no and raw_line. Numbering them requires a shuffle by page."""
        return cls(
            extend(lines, page=f"line_no DIV {PAGE_LINES}", is_skipped="false"),
            key,
            quoted,
            False,
        )

    @classmethod
    def of_splits(cls, lines: DataFrame, key: str, quoted: bool = False) -> "CsvFiles":
        """Build from a scan of ``key``, split_start, raw_line and is_skipped that has fixed partitioning.

        Lines are ordered within each split, so they are numbered and parsed in the partition that reads them.
        """
        return cls(extend(lines, page="split_start"), key, quoted, True)

    def headers(self) -> DataFrame:
        """Return one row of header metadata per file.

        Columns: the key; raw_names and names, the raw and normalized header (empty if there is none);
        is_utf8; is_skipped; n_rows; n_blank_lines; and most_cells, the maximum cell count of any line.
        """
        first_pages = self._with_names(self._pages.filter("is_first_page"))
        return first_pages.drop(
            "page", "is_first_page", "first_line_no", "lines_before"
        )

    def rows(self, names: Sequence[str], files_where: str = "true") -> DataFrame:
        """Return the data rows of files whose ``headers`` row matches the ``files_where`` predicate.

        Columns: the key; row_no (1-based); is_ragged; and ``cells``, the text for each of ``names``,
        or null if absent. The nth occurrence of a name selects the nth column with that name.
        """
        occurrences = [
            (name, list(names[:index]).count(name)) for index, name in enumerate(names)
        ]
        matching_indices = "filter(transform(names, (own, place) -> IF(own = name, place, -1)), place -> place >= 0)"
        column_indices = (
            f"zip_with({literal(name for name, _ in occurrences)}, {literal(nth for _, nth in occurrences)}, "
            f"(name, nth) -> IF(nth = 0, int(array_position(names, name)) - 1, get({matching_indices}, nth)))"
        )
        page_keys = [self.key, "page"]
        pages = self._with_names(self._pages).filter(files_where)
        pages = pages.selectExpr(
            *page_keys,
            "first_line_no",
            "lines_before",
            "is_utf8",
            "size(names) AS width",
            f"{column_indices} AS places",
        )
        non_blank = self._lines.filter("filled")
        if self._is_in_order:
            numbered = extend(
                non_blank.join(broadcast_if_small(pages), page_keys),
                line_in_page="line_no - first_line_no + 1",
            )
        else:
            numbered = extend(
                non_blank, line_in_page=f"row_number() {over(page_keys, ['line_no'])}"
            ).join(pages, page_keys)
        rows = extend(numbered, row_no="lines_before + line_in_page - 1").filter(
            "row_no > 0"
        )
        text = f"IF(is_utf8, string(content), {decode_windows_1252('content')})"
        return extend(
            rows, line=eval_once(split_csv_line(text, self._quoted))
        ).selectExpr(
            self.key,
            "row_no",
            "size(line) <> width AS is_ragged",
            f"{eval_once('transform(places, place -> get(line, place))')} AS cells",
        )

    def _with_names(self, pages: DataFrame) -> DataFrame:
        text = f"IF(is_utf8, string(header), {decode_windows_1252('header')})"
        parsed = extend(
            pages,
            raw_names=eval_once(
                f"coalesce({split_csv_line(text, self._quoted)}, array())"
            ),
        ).drop("header")
        return extend(
            parsed,
            names=eval_once(
                f"transform(raw_names, raw_name -> {normalize_whitespace('raw_name')})"
            ),
        )

    def _describe_pages(self) -> DataFrame:
        if self._quoted:
            n_commas = f"size({split_csv_line("decode(content, 'ISO-8859-1')", quoted=True)}) - 1"
        else:
            n_commas = "length(content) - octet_length(replace(string(content), ','))"
        pages = aggregate_by(
            self._lines,
            [self.key, "page"],
            n_filled="count_if(filled)",
            n_blank="count_if(NOT filled)",
            all_utf8="bool_and(is_valid_utf8(string(content)) IS NOT FALSE)",
            most_commas=f"max({n_commas})",
            is_skipped="bool_or(is_skipped)",
            first_line_no="min(line_no)",
            first_line="min_by(content, line_no) FILTER (WHERE filled)",
        )
        file_window = over([self.key])
        running_window = over([self.key], ["page"])
        return pages.selectExpr(
            self.key,
            "page",
            "is_skipped",
            "first_line_no",
            f"count(*) {running_window} = 1 AS is_first_page",
            f"sum(n_filled) {running_window} - n_filled AS lines_before",
            f"min_by(first_line, IF(n_filled > 0, page, NULL)) {file_window} AS header",
            f"bool_and(all_utf8) {file_window} AS is_utf8",
            f"greatest(sum(n_filled) {file_window} - 1, 0) AS n_rows",
            f"sum(n_blank) {file_window} AS n_blank_lines",
            f"coalesce(max(most_commas) {file_window} + 1, 0) AS most_cells",
        )


def with_parsed_doubles(rows: DataFrame, cells: str = "cells") -> DataFrame:
    """Add a ``numbers`` array with each cell parsed as by ``cell_as_double``."""
    return _cast_cells(rows, cells, "numbers", "DOUBLE", _parse_doubles(cells))


def with_parsed_integers(rows: DataFrame, cells: str) -> DataFrame:
    """Add a ``wholes`` array with each cell parsed as an integer, or null if it is not one."""
    fallback_expr = f"zip_with({cells}, {_parse_doubles(cells)}, (text, number) -> {cell_as_bigint('text', 'number')})"
    return _cast_cells(rows, cells, "wholes", "BIGINT", fallback_expr)


def _parse_doubles(cells: str) -> str:
    return f"transform({cells}, cell -> {cell_as_double('cell')})"


def _cast_cells(
    rows: DataFrame, cells: str, name: str, sql_type: str, fallback_expr: str
) -> DataFrame:
    """Cast the cell array to ``sql_type``, falling back to per-cell parsing when needed.

    Nearly all rows contain only plain decimals, for which a single array cast is correct and fast.
    """
    is_plain = f"concat_ws('', {cells}) RLIKE {literal(_PLAIN_DECIMALS)}"
    cast_rows = extend(
        rows,
        _cast=eval_once(
            f"IF({is_plain}, try_cast({cells} AS ARRAY<{sql_type}>), NULL)"
        ),
    )
    result_expr = (
        f"IF(forall(_cast, value -> value IS NOT NULL), _cast, {fallback_expr})"
    )
    return extend(cast_rows, **{name: eval_once(result_expr)}).drop("_cast")
