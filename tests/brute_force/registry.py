"""Reference student registry that applies requests sequentially to a dict."""

import json
import re
from collections.abc import Iterable
from datetime import date


def parse_student(request_body: str | None) -> tuple[str, date] | None:
    try:
        fields = json.loads(request_body)
        name = fields["name"]
        date_str = fields["enrollment_date"]
        is_valid = (
            isinstance(name, str)
            and len(name) <= 100
            and re.fullmatch(r"\d{4}-\d\d-\d\d", date_str)
        )
        return (name, date.fromisoformat(date_str)) if is_valid else None
    except (TypeError, ValueError, KeyError):
        return None


def replay_requests(
    students: Iterable[tuple], requests: Iterable[tuple]
) -> list[tuple]:
    students_by_id = {student_id: tuple(fields) for student_id, *fields in students}
    max_id = max(students_by_id, default=0)
    for _, _, method, student_id, request_body in sorted(
        set(requests), key=lambda r: (r[1], r[0])
    ):
        if method == "POST" and (student := parse_student(request_body)):
            max_id += 1
            students_by_id[max_id] = student
        elif method == "DELETE":
            students_by_id.pop(student_id, None)
    return [(student_id, *student) for student_id, student in students_by_id.items()]
