"""SQL definitions for the drop file queries."""

from metercast.queries.shared_sql import (
    DROP_MATCHES_CTES,
    DROP_READINGS_CTES,
    FILES_CTES,
    INGESTED_STORE_CTES,
    parse_number_sql,
    build_query,
    parse_timestamp_sql,
)
from metercast.schemas import DESCRIPTIVE_HEADER

_FILE_COUNTS_CTES = (
    *DROP_MATCHES_CTES,
    """file_counts AS (
        SELECT *, (SELECT count(*) FROM drop_readings r WHERE r.file_id = f.file_id) AS n_read,
               (SELECT count(*) FROM drop_matches m WHERE m.file_id = f.file_id) AS n_matched
        FROM drop_files f WHERE suffix(file_name, '.csv'))""",
)

READ_DROP_FILES = build_query(
    DROP_READINGS_CTES,
    "SELECT file_id, line_no, entity_id, horodate, valeur FROM drop_readings",
)

LOAD_ANY_FILE = build_query(
    FILES_CTES,
    """empty_cells AS (
        SELECT file_id, count(*) AS n
        FROM (SELECT file_id, fields, generate_subscripts(header, 1) AS place FROM data_lines)
        WHERE coalesce(fields[place], '') = '' GROUP BY file_id)""",
    """SELECT file_id, separator AS field_separator, header IS NOT NULL AS is_loaded,
           CASE WHEN is_loaded THEN len(lines) - 1 END AS n_rows, len(header) AS n_columns,
           CASE WHEN is_loaded THEN coalesce(n, 0) END AS n_empty_cells
    FROM files LEFT JOIN empty_cells USING (file_id)""",
)

CLEAN_FILE_COLUMNS = build_query(
    FILES_CTES,
    f"""kept AS (
        SELECT * FROM (SELECT file_id, unnest(header) AS name, generate_subscripts(header, 1) AS column_no
                       FROM files WHERE separator = ';')
        WHERE name NOT IN {DESCRIPTIVE_HEADER} AND NOT prefix(name, 'Unnamed') AND trim(name, ' ') <> '')""",
    "cells AS (SELECT k.*, nullif(fields[column_no], '') AS cell FROM kept k LEFT JOIN data_lines USING (file_id))",
    f"""SELECT file_id, column_no::INT AS column_no, replace(trim(name, ' '), '  ', ' ') AS clean_name,
           count(cell) AS n_filled,
           CASE WHEN bool_or(strftime({parse_timestamp_sql("cell")}, '%Y-%m-%d %H:%M:%S') = cell) THEN 'datetime'
                WHEN n_filled > 0 AND count({parse_number_sql("cell")}) = n_filled THEN 'numeric'
                ELSE 'categorical' END AS column_kind
    FROM cells GROUP BY 1, 2, 3""",
)

INGEST_SUMMARY = build_query(
    _FILE_COUNTS_CTES,
    """SELECT arrived_at::DATE AS arrival_date, count(*) AS n_files, count(*) FILTER (n_matched > 0) AS n_successful,
           n_files - n_successful AS n_failed, sum(n_read)::BIGINT AS n_records, sum(n_matched)::BIGINT AS n_updates,
           n_successful / n_files AS success_rate
    FROM file_counts GROUP BY 1""",
)

INGEST_DROP_FILES = build_query(
    _FILE_COUNTS_CTES,
    """SELECT file_id, entity_id, file_name, n_matched > 0 AS success, n_read AS records_processed,
           n_matched AS predictions_updated, n_matched > 0 AS archived,
           CASE WHEN n_read = 0 THEN 'unreadable' WHEN n_matched = 0 THEN 'no_match' END AS error_code
    FROM file_counts""",
)

INGEST_DAILY_ACTUALS = build_query(
    INGESTED_STORE_CTES,
    "SELECT * FROM ingested_store WHERE target_timestamp::DATE = DATE '2024-05-06'",
)
