"""Twelve hand-made session reports (invented for the tests) and their small dimensions."""

from progmon.operators.prepare import RAW_SCHEMA

# (id, region, school, session date, held code, session text, male/female enrolled,
#  male/female attended, headteacher code, counsellor code, disability answer, count, types)
ROWS = [
    (1, "North", "A", "2026-01-03", 1, "Session Zero", 50, 50, 40, 50, 1, 1, "yes", "2", "visual hearing_loss"),
    (2, "North", "A", "2026-01-04", 1, "Session 2", 50, 50, 30, 41, 2, 1, "no", None, None),
    (3, "North", "A", "2026-01-04", 1, "Session 10", 50, 50, 60, 60, 1, None, "yes", "2.7", "visual"),
    (4, "North", "B", "2026-01-05", 1, "Session 1: Intro", 8, 8, 1, 0, None, 2, "Yes", "none", None),
    (5, "North", "C", "2026-01-06", 2, "Session 2", None, None, None, None, None, None, None, None, None),
    (6, "South", "D", "2026-01-12", 1, "Session 05", 20, 20, None, 10, 1, 2, "no", None, None),
    (7, "South", "E", "2026-01-13", 1, "session 3", 0, 0, 5, 5, 2, 2, "no", None, None),
    (8, "South", "E", "2026-01-20", 1, "Session 4", 10, 10, 7, 8, 1, 1, None, None, None),
    (9, "South", "F", "2026-01-21", None, None, None, None, None, None, None, None, None, None, None),
    (10, "South", "G", "2025-08-31", 1, "Session 23", 10, 10, 4, 4, 2, 2, "no", None, None),
    (11, "South", "G", None, 1, "Session 2", 10, 10, 6, 6, 1, 1, "no", None, None),
    (12, "Elsewhere", "H", "2025-09-01", 1, "Session 2", 10, 10, 9, 8, 1, 1, "no", None, None),
]

FIELDS = ["submission_id", "region", "school", "session_date_raw", "held_code", "session_text",
          "male_enrolled", "female_enrolled", "male_attended", "female_attended",
          "headteacher_code", "counsellor_code", "disability_answer", "disability_count_raw",
          "disability_types_raw"]

THEMES = ["Responsible Citizenship", "Honesty", "Integrity", "Diversity", "Equity", "Discipline",
          "Self-Directed Learning", "Adaptability", "Resourcefulness", "Leadership", "Confidence"]


def reports(spark):
    full = []
    for row in ROWS:
        values = dict(zip(FIELDS, row))
        values["instance_uuid"] = f"uuid:{row[0]:036d}"
        values["submitted_at_raw"] = "2026-02-01T10:00:00"
        full.append(tuple(values.get(name) for name, _ in RAW_SCHEMA))
    ddl = ", ".join(f"{n} {t}" for n, t in RAW_SCHEMA)
    return spark.createDataFrame(full, ddl)


def registry(spark):
    return spark.createDataFrame([("North", 4, 1), ("South", 3, 2), ("West", 3, 3)],
                                 "region string, region_total bigint, region_order int")


def catalogue(spark):
    rows = [(0, "Session 0", "S0: Orientation", "Orientation", "Orientation")]
    for i, theme in enumerate(THEMES, start=1):
        for n, kind in ((2 * i - 1, "Understanding"), (2 * i, "Applying")):
            rows.append((n, f"Session {n}", f"S{n}: {kind} {theme}", theme, kind))
    return spark.createDataFrame(rows, "session_number int, session_clean string, session_label string, "
                                       "value_theme string, session_type string")
