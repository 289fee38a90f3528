"""Landed CSV files stored one row per text line: sizes, parsing and quarantine.

Files land as rows of (file_name, line_no, line). Parsing works on those rows
with built-in string functions, so every file is parsed in parallel and each
bad line is kept with a reason instead of failing the load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylvan.functions.labels import strip_white
from sylvan.session import checkpoint_dir

BOM = "﻿"

# The census CSV header: its 15 column names in file order, joined by ', '.
CENSUS_HEADER_NAMES = (
    "age", "workclass", "fnlwgt", "education", "education-num", "marital-status", "occupation",
    "relationship", "race", "sex", "capital-gain", "capital-loss", "hours-per-week", "native-country", "income",
)
CENSUS_DELIMITER = ", "
CENSUS_NUMERIC_FIELDS = ("age", "fnlwgt", "education-num", "capital-gain", "capital-loss", "hours-per-week")

# Flow extract columns never parsed: label copy, addresses and per-second rates.
FLOW_UNCHECKED = ("Label", "IPV4_SRC_ADDR", "IPV4_DST_ADDR", "SRC_TO_DST_SECOND_BYTES", "DST_TO_SRC_SECOND_BYTES")
FLOW_TARGET = "Attack"

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
MOST_BROADCAST_BYTES = 64 << 20
MOST_COLUMNS = 2_000


def file_sizes(lines: DataFrame) -> DataFrame:
    """(file_name, size_bytes): UTF-8 bytes of every line plus one newline byte each."""
    return lines.groupBy("file_name").agg((F.sum(F.octet_length("line") + 1)).cast("bigint").alias("size_bytes"))


def files_under(lines: DataFrame, prefix: str) -> DataFrame:
    return lines.where(F.col("file_name").startswith(prefix))


def _is_blank(line: F.Column) -> F.Column:
    return strip_white(line) == ""


def _small(heads: DataFrame) -> DataFrame:
    """The header table marked for broadcast if its measured size allows, so that lines need not be shuffled by file."""
    checkpoint_dir(heads.sparkSession)
    heads = heads.checkpoint(eager=True)
    size = heads.agg(F.sum(F.octet_length("file_name") + F.octet_length("_header"))).first()[0] or 0
    return F.broadcast(heads) if size <= MOST_BROADCAST_BYTES else heads


def _with_headers(lines: DataFrame, skip: F.Column) -> DataFrame:
    """Adds each file's header line (its first non-skipped line) as ``_header`` and ``_header_no``."""
    kept = lines.where(~skip)
    heads = kept.groupBy("file_name").agg(F.min(F.struct("line_no", "line")).alias("_h")).select(
        "file_name", F.col("_h.line_no").alias("_header_no"), F.col("_h.line").alias("_header")
    )
    return kept.join(_small(heads), "file_name")


def _int_field(text: F.Column, kind: str = "int") -> tuple[F.Column, F.Column]:
    """(parsed value, is valid) for a base-10 integer field trimmed of blanks."""
    t = F.trim(text)
    parsed = t.try_cast(kind)
    return parsed, t.rlike(_INTEGER) & parsed.isNotNull()


def parse_census_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantine) for census files delimited by comma plus space.

    Valid rows carry file_name, line_no and the 15 fields with '-' in names
    replaced by '_'; the six numeric fields are ints. The quarantine holds
    file_name, line_no, reason ('bad_header', 'field_count', 'bad_number') and
    the line unchanged. Empty and whitespace-only lines are skipped.
    """
    expected = CENSUS_DELIMITER.join(CENSUS_HEADER_NAMES)
    framed = _with_headers(lines, _is_blank(F.col("line")))
    header_ok = F.regexp_replace(F.col("_header"), f"^{BOM}", "") == F.lit(expected)
    fields = F.split(F.col("line"), CENSUS_DELIMITER, -1)
    framed = framed.withColumn("_fields", fields)
    names = [n.replace("-", "_") for n in CENSUS_HEADER_NAMES]
    values, checks = {}, []
    for i, raw in enumerate(CENSUS_HEADER_NAMES):
        cell = F.try_element_at(F.col("_fields"), F.lit(i + 1))
        if raw in CENSUS_NUMERIC_FIELDS:
            parsed, ok = _int_field(cell, "int")
            values[names[i]] = parsed
            checks.append(ok)
        else:
            values[names[i]] = cell
    numbers_ok = checks[0]
    for c in checks[1:]:
        numbers_ok = numbers_ok & c
    count_ok = F.size("_fields") == len(CENSUS_HEADER_NAMES)
    is_data = F.col("line_no") != F.col("_header_no")
    reason = (
        F.when(~header_ok, F.lit("bad_header"))
        .when(~is_data, F.lit(None))
        .when(~count_ok, F.lit("field_count"))
        .when(~F.coalesce(numbers_ok, F.lit(False)), F.lit("bad_number"))
    )
    checked = framed.withColumn("_reason", reason)
    valid = checked.where(header_ok & is_data & F.col("_reason").isNull()).select(
        "file_name", "line_no", *[values[n].alias(n) for n in names]
    )
    quarantine = checked.where(F.col("_reason").isNotNull()).select("file_name", "line_no", F.col("_reason").alias("reason"), "line")
    return valid, quarantine


def _numeric_names(headers: DataFrame) -> list[str]:
    """The numeric columns that flow headers name, in header order: at most ``MOST_COLUMNS``, those of most files."""
    names = headers.select(F.posexplode("_names").alias("place", "name")).where(~F.col("name").isin(*FLOW_UNCHECKED, FLOW_TARGET))
    ranked = names.groupBy("name").agg(F.count("*").alias("files"), F.min("place").alias("place"))
    kept = ranked.orderBy(F.desc("files"), "place", "name").limit(MOST_COLUMNS).collect()
    return [r["name"] for r in sorted(kept, key=lambda r: (r["place"], r["name"]))]


def parse_flow_lines(lines: DataFrame, numeric_columns: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame, list[str]]:
    """(valid rows, quarantine, numeric column names) for comma-delimited flow extracts.

    Each file's first line names its columns; of columns with one name, the first counts. Lines of a file whose
    header does not name Attack are set aside as 'bad_header'. The label copy, addresses and
    rates are dropped unchecked; Attack is the target, kept as written; every
    other column is numeric: empty means null, anything else must be a base-10
    integer or the line is quarantined. Empty lines are skipped.
    """
    framed = _with_headers(lines, F.col("line") == "").withColumn("_names", F.split("_header", ",", -1))
    header_ok = F.array_contains("_names", FLOW_TARGET)
    is_header = F.col("line_no") == F.col("_header_no")
    if numeric_columns is None:
        numeric_columns = _numeric_names(framed.where(is_header & header_ok))
    framed = framed.where(~is_header).withColumn("_fields", F.split("line", ",", -1))
    count_ok = F.size("_fields") == F.size("_names")
    # A column that the header lacks has place 0 and so no cell.
    cells = {c: F.get("_fields", F.array_position("_names", F.lit(c)).cast("int") - 1) for c in (*numeric_columns, FLOW_TARGET)}
    framed = framed.select("*", *(cell.alias(f"_cell{i}") for i, cell in enumerate(cells.values())))
    values, numbers_ok = {}, F.lit(True)
    for i, name in enumerate(numeric_columns):
        cell = F.col(f"_cell{i}")
        parsed = cell.try_cast("bigint")
        values[name] = F.when(cell != "", parsed)
        numbers_ok &= F.coalesce(cell == "", F.lit(True)) | (cell.rlike(_INTEGER) & parsed.isNotNull())
    reason = F.when(~header_ok, "bad_header").when(~count_ok, "field_count").when(~numbers_ok, "bad_number")
    checked = framed.withColumn("_reason", reason)
    valid = checked.where(F.col("_reason").isNull()).select(
        "file_name", "line_no", *[values[n].alias(n) for n in numeric_columns], F.col(f"_cell{len(numeric_columns)}").alias(FLOW_TARGET)
    )
    quarantine = checked.where(F.col("_reason").isNotNull()).select("file_name", "line_no", F.col("_reason").alias("reason"), "line")
    return valid, quarantine, list(numeric_columns)


def parse_labelled_lines(
    lines: DataFrame, delimiter: str, target: str, categorical: Sequence[str], numeric: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantine) for delimited files of any layout whose first line names the columns.

    Valid rows carry file_name, line_no, the target and categories as written and the numeric columns
    as doubles, null where empty. The quarantine gives a reason for every other line: 'field_count',
    'no_target' or 'bad_number'. Fails if a header lacks one of the columns.
    """
    split = lambda text: F.split(text, rf"\Q{delimiter}\E", -1)
    framed = _with_headers(lines, F.lit(False)).withColumn("_names", split(F.regexp_replace("_header", f"^{BOM}", "")))
    wanted = [target, *categorical, *numeric]
    lacking = F.array_except(F.array(*map(F.lit, wanted)), "_names")
    bad = framed.where((F.col("line_no") == F.col("_header_no")) & (F.size(lacking) > 0)).select("file_name", lacking).first()
    if bad:
        raise ValueError(f"the header of {bad[0]} lacks the columns {bad[1]}")
    framed = framed.where(F.col("line_no") != F.col("_header_no")).withColumn("_fields", split(F.col("line")))
    cell = {c: F.try_element_at("_fields", F.array_position("_names", F.lit(c)).cast("int")) for c in wanted}
    number = {c: F.when(cell[c].rlike(_DECIMAL), cell[c].try_cast("double")) for c in numeric}
    numbers_ok = F.lit(True)
    for c in numeric:
        numbers_ok &= (cell[c] == "") | F.coalesce(F.abs(number[c]) < float("inf"), F.lit(False))
    checked = framed.withColumn(
        "_reason",
        F.when(F.size("_fields") != F.size("_names"), "field_count").when(cell[target] == "", "no_target").when(~numbers_ok, "bad_number"),
    )
    valid = checked.where("_reason IS NULL").select(
        "file_name", "line_no", *(cell[c].alias(c) for c in (target, *categorical)), *(number[c].alias(c) for c in numeric)
    )
    return valid, checked.where("_reason IS NOT NULL").select("file_name", "line_no", F.col("_reason").alias("reason"), "line")
