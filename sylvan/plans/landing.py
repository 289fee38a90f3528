"""Jobs over landed CSV files: sizes, typed loads with quarantine, and the CSV sink."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from sylvan.session import work_path
from sylvan.sources import landed
from sylvan.sources.files import read_csv, write_csv
from sylvan.sources.tables import CENSUS_PEOPLE, LANDED_LINES, read_table

log = logging.getLogger("sylvan")

CENSUS_PREFIX = "landing/census/"
FLOWS_PREFIX = "landing/flows/"


def source_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes on disk of every landed file: its lines' UTF-8 bytes plus one newline each."""
    return landed.file_sizes(read_table(spark, data_dir, LANDED_LINES))


SOURCE_SIZE_SQL = "SELECT file_name, CAST(sum(strlen(line) + 1) AS BIGINT) AS size_bytes FROM landed_lines GROUP BY file_name"


def write_load(spark: SparkSession, name: str, valid: DataFrame, quarantine: DataFrame, output_path: str | None) -> DataFrame:
    """Write valid rows and the quarantine as parquet tables; return the valid table read back."""
    base = output_path or work_path(spark, name)
    valid.write.mode("errorifexists").parquet(f"{base}/valid")
    quarantine.write.mode("errorifexists").parquet(f"{base}/quarantine")
    log.info("%s: valid rows and quarantine written under %s", name, base)
    return spark.read.parquet(f"{base}/valid")


def census_csv_load(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Typed census rows from the landed census files; bad lines go to a quarantine table."""
    lines = landed.files_under(read_table(spark, data_dir, LANDED_LINES), CENSUS_PREFIX)
    valid, quarantine = landed.parse_census_lines(lines)
    return write_load(spark, "census_csv_load", valid, quarantine, output_path)


def census_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed census lines that cannot be loaded, with the reason."""
    lines = landed.files_under(read_table(spark, data_dir, LANDED_LINES), CENSUS_PREFIX)
    return landed.parse_census_lines(lines)[1]


_CENSUS_HEADER = "age, workclass, fnlwgt, education, education-num, marital-status, occupation, relationship, race, sex, capital-gain, capital-loss, hours-per-week, native-country, income"
_NUMERIC_POSITIONS = (1, 3, 5, 11, 12, 13)

_CENSUS_PARSE_CTE = f"""
WITH l AS (SELECT * FROM landed_lines WHERE starts_with(file_name, 'landing/census/') AND trim(line) <> ''),
h AS (SELECT file_name, arg_min(line, line_no) AS header, min(line_no) AS header_no FROM l GROUP BY file_name),
x AS (
  SELECT l.file_name, l.line_no, l.line, h.header_no,
         regexp_replace(h.header, '^﻿', '') = '{_CENSUS_HEADER}' AS header_ok,
         string_split(l.line, ', ') AS f
  FROM l JOIN h USING (file_name)),
y AS (
  SELECT *, len(f) = 15 AS count_ok,
         {" AND ".join(f"coalesce(regexp_matches(trim(f[{i}]), '^[+-]?[0-9]+$') AND TRY_CAST(trim(f[{i}]) AS INTEGER) IS NOT NULL, false)" for i in _NUMERIC_POSITIONS)} AS numbers_ok
  FROM x)
"""

CENSUS_LINE_QUARANTINE_SQL = _CENSUS_PARSE_CTE + """
SELECT file_name, line_no,
       CASE WHEN NOT header_ok THEN 'bad_header' WHEN NOT count_ok THEN 'field_count' ELSE 'bad_number' END AS reason, line
FROM y
WHERE NOT header_ok OR (line_no <> header_no AND (NOT count_ok OR NOT numbers_ok))
"""

_CENSUS_OUT = (
    "age", "workclass", "fnlwgt", "education", "education_num", "marital_status", "occupation", "relationship",
    "race", "sex", "capital_gain", "capital_loss", "hours_per_week", "native_country", "income",
)

CENSUS_CSV_LOAD_SQL = _CENSUS_PARSE_CTE + "SELECT file_name, line_no, " + ", ".join(
    (f"CAST(trim(f[{i}]) AS INTEGER) AS {name}" if i in _NUMERIC_POSITIONS else f"f[{i}] AS {name}")
    for i, name in enumerate(_CENSUS_OUT, start=1)
) + " FROM y WHERE header_ok AND line_no <> header_no AND count_ok AND numbers_ok"


def flows_csv_load(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Typed flow features from landed flow extracts; addresses, rates and Label dropped unchecked.

    The role of each column is stored beside the rows, as the table ``roles``: Attack is the target,
    all other kept columns are numeric.
    """
    lines = landed.files_under(read_table(spark, data_dir, LANDED_LINES), FLOWS_PREFIX)
    valid, quarantine, numeric = landed.parse_flow_lines(lines)
    base = output_path or work_path(spark, "flows_csv_load")
    loaded = write_load(spark, "flows_csv_load", valid, quarantine, base)
    roles = [(c, "numeric") for c in numeric] + [(landed.FLOW_TARGET, "target")]
    spark.createDataFrame(roles, "column_name string, role string").write.parquet(f"{base}/roles")
    return loaded


def csv_sink(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Census records written as CSV (header row, no index column) and read back with their schema."""
    census = read_table(spark, data_dir, CENSUS_PEOPLE)
    target = output_path or work_path(spark, "census_csv")
    write_csv(census, target)
    return read_csv(spark, target, census.schema)


CSV_SINK_SQL = "SELECT * FROM census_people"


# Numeric columns of the landed flow extracts, in header order.
_FLOW_NUMERIC = (
    "L4_SRC_PORT", "L4_DST_PORT", "PROTOCOL", "IN_BYTES", "IN_PKTS", "OUT_BYTES", "OUT_PKTS",
    "FLOW_DURATION_MILLISECONDS", "TCP_WIN_MAX_IN",
)


def _flow_cell(name: str) -> str:
    return f"trim(f[list_position(names, '{name}')])"


FLOWS_CSV_LOAD_SQL = f"""
WITH l AS (SELECT * FROM landed_lines WHERE starts_with(file_name, 'landing/flows/') AND line <> ''),
h AS (SELECT file_name, arg_min(line, line_no) AS header, min(line_no) AS header_no FROM l GROUP BY file_name),
x AS (SELECT l.file_name, l.line_no, string_split(h.header, ',') AS names, string_split(l.line, ',') AS f
      FROM l JOIN h USING (file_name) WHERE l.line_no <> h.header_no),
y AS (SELECT file_name, line_no, len(f) = len(names) AS count_ok,
             {", ".join(f"{_flow_cell(c)} AS {c}" for c in _FLOW_NUMERIC)},
             f[list_position(names, 'Attack')] AS Attack FROM x)
SELECT file_name, line_no,
       {", ".join(f"CASE WHEN {c} = '' THEN NULL ELSE CAST({c} AS BIGINT) END AS {c}" for c in _FLOW_NUMERIC)}, Attack
FROM y
WHERE count_ok AND {" AND ".join(f"({c} = '' OR (regexp_matches({c}, '^[+-]?[0-9]+$') AND TRY_CAST({c} AS BIGINT) IS NOT NULL))" for c in _FLOW_NUMERIC)}
"""
