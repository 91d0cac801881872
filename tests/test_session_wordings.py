"""Which catalogue session a wording means, on made-up wordings."""

from progmon.operators.sessions import session_text_resolution

MEANT = {
    "session 4": 4, "SESSION 4: RESPECT": 4, "S4 Respect": 4, "Lesson 4: Respect": 4, "Session 04": 4,
    "Orientation (session 0)": 0, "SESSION ZERO": 0, "Session 230": None, "Class4": None, "lessons 4": None,
    "Notes only": None, "session " + "9" * 40: None, "Respect, s 3, then session 5": 3,
}


def test_wordings_give_their_catalogue_number(spark):
    rows = [(i, text) for i, text in enumerate(MEANT)] + [(0, "session 4"), (99, "session 4"), (100, None), (101, "")]
    reports = spark.createDataFrame(rows, "submission_id long, session_text string")
    catalogue = spark.createDataFrame([(n, f"Session {n}") for n in range(23)], "session_number int, session_clean string")
    found = {r.session_text: r for r in session_text_resolution(reports, catalogue).collect()}
    assert {text: r.catalogue_number for text, r in found.items()} == MEANT
    assert found["session 4"].forms == 2 and found["session 4"].standard_number is None
