"""Checks on `sink_files`, a table with one row per file in the scorer's output folder."""

from pyspark.sql import DataFrame, SparkSession

from tickscope.operators import output_files
from tickscope.plans import sql_parts as sql
from tickscope.plans.inputs import load_table


def recent_sink_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files a dashboard refresh reads: the latest 500 from the last 30 minutes."""
    files = load_table(spark, data_dir, "sink_files").select("file_name", "modified_at")
    return output_files.recent_files(files)


RECENT_SINK_FILES_SQL = f"""
SELECT file_name, {sql.to_utc("modified_at")} AS modified_at,
    (row_number() OVER (ORDER BY modified_at DESC, file_name))::INT AS position
FROM sink_files
WHERE suffix(file_name, '.csv')
    AND epoch_us(modified_at) > (SELECT epoch_us(max(modified_at)) - 1800000000 FROM sink_files)
QUALIFY position <= 500"""


def sink_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's status to show what the dashboard skips or double-counts."""
    return output_files.audit_output_files(load_table(spark, data_dir, "sink_files"))


SPLIT_FILES = r"""split_files AS (
    SELECT file_name, records[1] AS header, records[2:] AS lines,
        CASE WHEN NOT suffix(file_name, '.csv') THEN 'not_csv'
            WHEN file_text IS NULL THEN 'unreadable' WHEN len(records) = 0 THEN 'empty'
            WHEN list_max([len(fields) FOR fields IN records]) > len(header) THEN 'malformed'
            WHEN NOT is_committed THEN 'uncommitted' ELSE 'ok' END AS status
    FROM (
        SELECT *, [
            [if(prefix(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
             FOR cell IN regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1)]
            FOR record IN regexp_extract_all(file_text, '(?:"[^"]*"|[^\r\n])+')] AS records
        FROM sink_files))"""

SINK_FOLDER_AUDIT_SQL = f"""
WITH {SPLIT_FILES},
figures AS (
    SELECT file_name, len(lines) AS line_count,
        len([1 FOR fields IN lines
             IF ({sql.parse_iso_timestamp("fields[list_position(header, 'timestamp')]")}) IS NULL])
            AS bad_time_lines,
        (7 - len(list_intersect(header, {[*output_files.CSV_HEADER]})))::INT AS missing_columns
    FROM split_files WHERE status IN ('uncommitted', 'ok'))
SELECT file_name, status, line_count, bad_time_lines, missing_columns
FROM split_files LEFT JOIN figures USING (file_name)"""
