"""DuckDB queries over the input tables that compute each file job's expected output for tests."""

_DATASET_FILES = """
SELECT local_path, file_bytes, parts[2] AS dataset, parts[3] AS load_mode,
    array_to_string(parts[4:], '/') AS relative_path, octet_length(file_bytes) AS size_bytes
FROM (SELECT *, split(local_path, '/') AS parts FROM local_files)
WHERE parts[1] = 'data' AND parts[2] <> '' AND parts[3] IN ('sample', 'full')
    AND array_to_string(parts[4:], '/') <> ''"""

_PARSED_MANIFESTS = """
SELECT manifest_path,
    CASE WHEN NOT json_valid(manifest_json) THEN NULL WHEN json_type(manifest_json) = 'OBJECT' THEN from_json(
        manifest_json, '{"dataset": "VARCHAR", "mode": "VARCHAR",
            "files": [{"local_path": "VARCHAR", "size_bytes": "BIGINT", "sha256": "VARCHAR"}]}') END AS manifest
FROM manifests"""

FILE_MANIFEST = f"""
SELECT dataset, load_mode, relative_path,
    CASE WHEN relative_path LIKE 'source/%.csv.gz' THEN 'source_csv_gz'
        WHEN relative_path LIKE 'processing/%.csv' THEN 'projected_csv' ELSE 'other' END AS kind,
    size_bytes, sha256(file_bytes) AS sha256,
    (sum(size_bytes) OVER (PARTITION BY dataset, load_mode))::BIGINT AS total_bytes
FROM ({_DATASET_FILES})"""

MANIFEST_AUDIT = f"""
WITH parsed AS ({_PARSED_MANIFESTS}), noted AS (
    FROM (
        SELECT manifest_path, unnest(manifest.files, recursive := true), generate_subscripts(manifest.files, 1) AS place
        FROM parsed
    ) WHERE local_path <> '' QUALIFY place = min(place) OVER (PARTITION BY manifest_path, local_path)
)
SELECT manifest_path, local_path,
    CASE WHEN file_bytes IS NULL THEN 'missing' WHEN size_bytes <> octet_length(file_bytes) THEN 'size_differs'
        WHEN lower(noted.sha256) <> sha256(file_bytes) THEN 'checksum_differs' ELSE 'ok' END AS status,
    size_bytes AS noted_bytes, octet_length(file_bytes) AS actual_bytes
FROM noted LEFT JOIN local_files USING (local_path)
UNION ALL SELECT manifest_path, '', 'unreadable', NULL, NULL FROM parsed WHERE manifest IS NULL"""

SYNC_PLAN = f"""
WITH listed AS (
    SELECT DISTINCT * FROM (
        SELECT manifest.dataset, manifest.mode AS load_mode, unnest(manifest.files).local_path AS local_path, 1 AS mark
        FROM ({_PARSED_MANIFESTS}) WHERE manifest_path = 'manifests/' || manifest.dataset || '_files.json')
), chosen AS (
    SELECT 'raw/' || local_path[6:] AS object_key, dataset, load_mode, size_bytes AS local_bytes
    FROM ({_DATASET_FILES}) LEFT JOIN listed USING (dataset, load_mode, local_path)
    QUALIFY mark IS NOT DISTINCT FROM max(mark) OVER (PARTITION BY dataset, load_mode)
)
SELECT object_key, dataset, load_mode, CASE WHEN local_bytes = size_bytes THEN 'SKIP' ELSE 'UPLOAD' END AS action,
    local_bytes, size_bytes AS stored_bytes
FROM chosen LEFT JOIN store_objects USING (object_key)
UNION ALL SELECT object_key, dataset, load_mode, 'DELETE', NULL, size_bytes
FROM store_objects ANTI JOIN chosen USING (object_key)
JOIN (SELECT DISTINCT dataset, load_mode FROM chosen)
    ON starts_with(object_key, 'raw/' || dataset || '/' || load_mode || '/')"""

SYNC_REPORT = f"""
SELECT dataset, load_mode, count(*) FILTER (action = 'UPLOAD') AS uploaded_cnt,
    count(*) FILTER (action = 'SKIP') AS skipped_cnt, count(*) FILTER (action = 'DELETE') AS deleted_cnt,
    coalesce(sum(local_bytes) FILTER (action = 'UPLOAD'), 0)::BIGINT AS uploaded_bytes,
    coalesce(sum(stored_bytes) FILTER (action = 'DELETE'), 0)::BIGINT AS deleted_bytes,
    count(local_bytes) AS total_objects, sum(local_bytes)::BIGINT AS total_bytes
FROM ({SYNC_PLAN}) GROUP BY 1, 2"""
