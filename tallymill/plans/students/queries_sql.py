"""DuckDB SQL equivalents of the student queries."""

_VALIDATED_ADD_REQUESTS = r"""
WITH bodies AS (
    SELECT DISTINCT request_id, received_at,
           CASE WHEN json_valid(request_body) THEN request_body END::JSON AS body
    FROM student_requests WHERE http_method = 'POST'
), fields AS (
    SELECT *,
           CASE WHEN json_type(body, '$.name') = 'VARCHAR' THEN body ->> '$.name' END AS student_name,
           CASE WHEN regexp_full_match(body ->> '$.enrollment_date', '\d{4}-\d\d-\d\d')
                THEN TRY_CAST(body ->> '$.enrollment_date' AS DATE) END AS enrollment_date
    FROM bodies
)
SELECT *, CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
               WHEN student_name IS NULL THEN 'name_missing'
               WHEN length(student_name) > 100 THEN 'name_too_long'
               WHEN enrollment_date IS NULL THEN 'bad_date'
               ELSE 'accepted' END AS verdict
FROM fields
"""

_NEW_STUDENTS = f"""
SELECT *, (SELECT coalesce(max(student_id), 0) FROM students)
          + row_number() OVER (ORDER BY received_at, request_id) AS student_id
FROM ({_VALIDATED_ADD_REQUESTS})
WHERE verdict = 'accepted'
"""

STUDENTS_DATABASE_COPY = "FROM students"

STUDENTS_JSON_EXPORT = """
SELECT student_id,
       json_object('student_id', student_id, 'name', student_name,
                   'enrollment_date', enrollment_date)::VARCHAR AS json_record,
       student_name, enrollment_date::VARCHAR AS enrollment_text
FROM students
"""

STUDENT_REQUESTS_VALIDATE = f"""
SELECT request_id, student_name, enrollment_date, verdict FROM ({_VALIDATED_ADD_REQUESTS})
"""

STUDENTS_APPEND_WITH_IDS = f"""
SELECT request_id, student_id, student_name, enrollment_date FROM ({_NEW_STUDENTS})
"""

STUDENTS_DELETE_BY_KEY = """
FROM students s
WHERE NOT EXISTS (FROM student_requests r WHERE r.http_method = 'DELETE' AND r.student_id = s.student_id)
"""

STUDENT_REGISTRY_JOB = f"""
SELECT * {STUDENTS_DELETE_BY_KEY}
UNION ALL
SELECT student_id, student_name, enrollment_date
FROM ({_NEW_STUDENTS}) s
WHERE NOT EXISTS (FROM student_requests r
                  WHERE r.http_method = 'DELETE' AND r.student_id = s.student_id
                    AND (r.received_at, r.request_id) > (s.received_at, s.request_id))
"""

STUDENT_REGISTRY_STREAM = STUDENT_REGISTRY_JOB
