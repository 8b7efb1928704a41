"""Queries for chat tasks and sessions: events, answers, artifacts and service health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from selvedge.operators import sessions, tasks
from selvedge.plans.artifacts import deliver_new_artifacts, seen_artifacts_table
from selvedge.queries import sql
from selvedge.sources.files import read_table, spread
from selvedge.sources.lakehouse import Lakehouse


def _read_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "task_event_lines"))


def _read_task_outcomes(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return tasks.aggregate_task_outcomes(
        tasks.parse_lines(_read_event_lines(spark, data_dir), "model_text", *fields)
    )


def event_log_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each task's log lines into named JSON events, up to and including its final response."""
    return tasks.extract_task_events(_read_event_lines(spark, data_dir))


EVENT_LOG_FRAMES_SQL = f"""
WITH lines AS (SELECT DISTINCT task_id, line_no, coalesce(line, '') AS line FROM task_event_lines),
names AS (
    SELECT task_id, line_no, if(line = '', NULL, {sql.strip("line[7:]")}) AS event_name
    FROM lines WHERE line = '' OR starts_with(line, 'event:')
), events AS (
    SELECT task_id, line_no, {sql.strip("line[6:]")} AS data
    FROM lines WHERE starts_with(line, 'data:') AND json_valid(data)
)
SELECT e.task_id, e.line_no, event_name, data
FROM events e ASOF LEFT JOIN names n ON e.task_id = n.task_id AND e.line_no > n.line_no
QUALIFY (e.line_no > min(e.line_no) FILTER (event_name = 'final_response') OVER (PARTITION BY e.task_id))
    IS NOT TRUE
"""


def event_context_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the chat session id from each event that has one."""
    return tasks.extract_events_with_field(
        _read_event_lines(spark, data_dir), "context_id"
    )


EVENT_CONTEXT_ID_SQL = f"""
SELECT task_id, line_no, {sql.json_string("data", "$.result.contextId")} AS context_id
FROM ({EVENT_LOG_FRAMES_SQL}) WHERE context_id <> ''
"""


def event_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the progress messages shown to users."""
    return tasks.extract_events_with_field(
        _read_event_lines(spark, data_dir), "progress_text"
    )


DATA_PARTS_SQL = f"""
SELECT *, json_extract_string(part, '$.data.type') AS data_type
FROM (
    SELECT task_id, line_no, generate_subscripts(parts, 1) AS position, unnest(parts) AS part
    FROM (SELECT *, json_extract(data, '$.result.status.message.parts[*]') AS parts FROM ({EVENT_LOG_FRAMES_SQL})))
WHERE json_extract_string(part, '$.kind') = 'data'
"""
EVENT_PROGRESS_SQL = f"""
SELECT task_id, line_no, first({sql.json_string("part", "$.data.status_text")} ORDER BY position) AS progress_text
FROM ({DATA_PARTS_SQL}) WHERE data_type = 'agent_progress_update' GROUP BY ALL HAVING progress_text <> ''
"""


def event_model_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each model turn, stripping embedded directives."""
    return tasks.extract_events_with_field(
        _read_event_lines(spark, data_dir), "model_text"
    )


EVENT_MODEL_TEXT_SQL = f"""
SELECT task_id, line_no, first(array_to_string(chunks, chr(10) || chr(10)) ORDER BY position) AS model_text
FROM (
    SELECT *, json_extract(part, '$.data.data.content.parts[*]')
        .list_transform(lambda chunk: regexp_replace({sql.json_string("chunk", "$.text")}, '«[^»]*»', '', 'g'))
        .list_transform(lambda text: {sql.strip("text")})
        .list_filter(lambda text: text <> '') AS chunks
    FROM ({DATA_PARTS_SQL}) WHERE data_type = 'llm_response')
WHERE len(chunks) > 0 GROUP BY ALL
"""


def task_final_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's final answer, last progress message, session id and completion status."""
    return _read_task_outcomes(
        spark, data_dir, "context_id", "progress_text"
    ).selectExpr(
        "task_id",
        "context_id",
        "progress_text AS last_progress",
        "answer",
        "used_fallback",
        "finished",
    )


TASK_OUTCOMES_SQL = f"""
SELECT *, coalesce({sql.strip("regexp_replace(last_text, '[«»]', '', 'g')")}, '{tasks.FALLBACK_ANSWER}') AS answer,
    last_text IS NULL AS used_fallback, final_line_no IS NOT NULL AS finished
FROM (SELECT task_id, min(logged_at) AS started_at FROM task_event_lines GROUP BY ALL)
NATURAL LEFT JOIN (
    SELECT task_id, count(*) AS events, min(line_no) FILTER (event_name = 'final_response') AS final_line_no
    FROM ({EVENT_LOG_FRAMES_SQL}) GROUP BY ALL)
NATURAL LEFT JOIN (
    SELECT task_id, arg_max(context_id, line_no) AS context_id FROM ({EVENT_CONTEXT_ID_SQL}) GROUP BY ALL)
NATURAL LEFT JOIN (
    SELECT task_id, arg_max(progress_text, line_no) AS last_progress FROM ({EVENT_PROGRESS_SQL}) GROUP BY ALL)
NATURAL LEFT JOIN (
    SELECT task_id, arg_max(model_text, line_no) AS last_text FROM ({EVENT_MODEL_TEXT_SQL}) GROUP BY ALL)
"""
TASK_FINAL_ANSWER_SQL = f"""
SELECT task_id, context_id, last_progress, answer, used_fallback, finished FROM ({TASK_OUTCOMES_SQL})
"""


def task_stream_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily chat service metrics: unfinished tasks, missing answers and final response latency."""
    return tasks.compute_daily_health(_read_task_outcomes(spark, data_dir))


TASK_STREAM_HEALTH_SQL = f"""
SELECT started_at::DATE AS day, count(*) AS tasks, coalesce(sum(events), 0)::BIGINT AS events,
    count(*) FILTER (NOT finished) AS unfinished_tasks, count(*) FILTER (used_fallback) AS fallback_answers,
    count(*) FILTER (answer = '') AS empty_answers, avg(duration) AS avg_seconds, max(duration) AS max_seconds
FROM (
    SELECT *, (SELECT (epoch_us(min(logged_at)) - epoch_us(started_at)) / 1e6 FROM task_event_lines l
               WHERE l.task_id = t.task_id AND line_no = final_line_no) AS duration
    FROM ({TASK_OUTCOMES_SQL}) t)
GROUP BY day
"""


def session_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per chat session turn, with its answer and the number of files it added."""
    artifacts = read_table(spark, data_dir, "session_artifacts")
    return sessions.build_session_turns(
        _read_task_outcomes(spark, data_dir, "context_id"), artifacts
    )


SESSION_TRANSCRIPTS_SQL = f"""
WITH turns AS (
    SELECT context_id AS session_id, row_number() OVER session AS turn_no, task_id, started_at, answer,
        lead(started_at, 1, 'infinity') OVER session AS ended_at
    FROM ({TASK_OUTCOMES_SQL}) WHERE context_id IS NOT NULL
    WINDOW session AS (PARTITION BY context_id ORDER BY started_at, task_id)
), files AS (
    SELECT session_id, filename, min(saved_at) AS dated FROM session_artifacts WHERE filename <> '' GROUP BY ALL
)
SELECT t.* EXCLUDE (ended_at), count(filename) AS new_files
FROM turns t LEFT JOIN files f ON t.session_id = f.session_id AND dated >= started_at AND dated < ended_at
GROUP BY ALL
"""


def artifact_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each artifact version as markdown, text or binary, and decode any text content."""
    artifacts = sessions.describe_artifacts(
        read_table(spark, data_dir, "session_artifacts")
    )
    return artifacts.drop("content_type").dropDuplicates(
        [*sessions.FILE_KEY, "version"]
    )


ARTIFACT_VERSIONS_SQL = """
SELECT DISTINCT session_id, filename, version, coalesce(content_type, 'application/octet-stream') AS media_type,
    if(media_type LIKE 'text/%' OR media_type LIKE '%json%', try(decode(content)), NULL) AS text_content,
    CASE WHEN text_content IS NULL THEN 'binary'
         WHEN media_type LIKE '%markdown%' OR filename LIKE '%.md' THEN 'markdown' ELSE 'text' END AS kind,
    octet_length(content) AS size_bytes
FROM session_artifacts WHERE filename <> ''
"""
ARTIFACT_KINDS_SQL = f"""
SELECT session_id, filename, version, kind, text_content, size_bytes FROM ({ARTIFACT_VERSIONS_SQL})
"""


def new_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each session's unseen artifacts and mark them as seen."""
    lakehouse = Lakehouse.temporary(spark)
    seen_artifacts_table(lakehouse).append(
        read_table(spark, data_dir, "seen_artifacts")
    )
    return deliver_new_artifacts(
        lakehouse, read_table(spark, data_dir, "session_artifacts")
    )


NEW_ARTIFACTS_SQL = f"""
SELECT session_id, filename, version, media_type AS content_type, size_bytes, kind
FROM ({ARTIFACT_VERSIONS_SQL}) ANTI JOIN seen_artifacts USING (session_id, filename)
QUALIFY version = max(version) OVER (PARTITION BY session_id, filename)
"""
