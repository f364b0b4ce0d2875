"""Small raw tables of edge-case rows. All names and malformed text are synthetic test data."""

from datetime import date, datetime, timedelta
from decimal import Decimal

BIG_ID = 2**53 + 1
LONG_NAME = "abcdefghij" * 30


def feed_timestamp(hours: float) -> datetime:
    """Return the timestamp ``hours`` after the start of the update feeds."""
    return datetime(2019, 4, 1) + timedelta(hours=hours)


AWARD_LINES = [
    "year\tcategory\twinner\tentity",
    "1990\tACTOR\tTrue\tAnn Lee  ",
    "1990\tACTOR\tTrue\tAnn Lee",
    "1990\tACTOR\tTrue\tAnn Lee",
    "\u3000\xa01991\tACTRESS\tFALSE\tANN LEE\u2028",
    '1990\tACTOR\t\t"Q"',
    "1990\tACTOR\tTrue\t Ann \textra\tfields",
    "1990\tACTOR\tTrue\t\tempty entity",
    "1990\tACTOR\tTrue\t",
    "\tACTOR\tTrue\tAnn",
    "1990,ACTOR,True,Ann",
    "",
    "   ",
    "1931/32\tACTOR AND ACTRESS DUO\tFalse\to'neil day-ROSS",
    "1992\tBENEFACTOR OF THE YEAR\ttie\tжанна д'арк",
    "1992\tVoice actor\tyes\tNobody",
    "\u0661\u0669\u0669\u0660\tSCORE\ttrue\tOther digits",
    "1993\t\tfalse\tback\\slash\u0085inside",
]

ACADEMY_AWARD = [
    (1990, "ACTOR", True, "Ann Lee"),
    (1990, "ACTOR", True, "Ann Lee"),
    (1991, "ACTRESS", False, "ANN LEE"),
    (1992, "ACTRESS IN A LEADING ROLE", None, "ann lee"),
    (1995, "ACTRESS ", True, "Ann Lee"),
    (None, "ACTRESS", True, "Ann Lee"),
    (None, "ACTOR", None, "No Year"),
    (-5, "ACTOR AND ACTRESS DUO", False, "o'neil day-ROSS"),
    (2**40, "ACTOR", False, "jose\u0301e"),
    (1993, "ACTRESS", False, None),
    (1993, "ACTRESS", False, ""),
    (1994, "DIRECTING (Comedy Picture)", True, "A, B and C, and D,, and  and E\t"),
    (1994, "DIRECTING", False, " and "),
    (1994, None, False, "No Category"),
    (None, None, None, None),
]

RAW_CLASS = [
    ("T1", "lee,ann", "CS", "C1", "Logic", "3"),
    ("T1", "lee,ann", "CS", "C1", "Logic", "3"),
    ("T1", "ANN LEE", "Computer Science", "C1", "Logic", "03"),
    ("T1", "lee, ann", "cs", "C2-H", "More Logic", " 4 "),
    ("T2", "mary-jo o'neil", "Math", "C2-H", "Algebra", "3.5"),
    ("T2", "ann marie lee", " Econ", "M3", "ALGEBRA II", "+2"),
    ("T3", "cher", "Geo", "M3", None, "TBA"),
    ("T4", "ann  lee", None, "M5", "algebra", ""),
    ("T4", "lee,ann,jr", "", "M5", "Algebra", "99999999999999999999"),
    ("T5", None, "TBD", None, "No Number", "1-3"),
    ("T6", "", "Math", "N7", "Numbers", "-1"),
    ("", "kim\xa0McCoy", "Math", "", "Empty Number", "3\n"),
    (None, "No Id", "Biology", "B9", "Cells", "1000"),
    (None, None, None, None, None, None),
]

CURRENT_STUDENT = [
    *(
        (sid, "Ann", "Lee", "08/22/1998", cno, "A-")
        for sid in ("S1", "S2", "S3")
        for cno in ("C1", "M3", "C2-H")
    ),
    ("S1", "Ann", "Lee", "08/22/1998", "C1", "A-"),
    ("S1", "Ann", "Lee", "1998-8-22", "C1-A", "A-"),
    ("S1", "Amy", "Zed", "1998-08-22", "C1-A-B", "F"),
    ("S1", " ANN ", "Lea", "1998-08-22", "C2-H-A", "W"),
    ("S2", "Ann", "Le", "8/22/1998", "X9", None),
    ("S4", "Ann", "Lee\U0001f600", "8/22/1998", "X9-A", "a"),
    ("S4", "Ann", "Le", "8/22/1998", "-A", "B "),
    ("s4", "null", "", "02/30/1999", "M3", ""),
    ("S5", "Unknown", "Unknown", "1900-01-01", "M5", "D+"),
    ("S6", "Unknown", "Unknown", "1/1/1900", "B9", "C"),
    ("S7", 'tab\t"quote"\\', "line\nbreak\r\u2028", "1998-08-22\n", "C1–A", "B"),
    ("S7", None, "Old", "1582-10-10", None, "B"),
    ("S8", LONG_NAME, "Long", "2/29/2000", "N7", "F"),
    ("S8", LONG_NAME[:150] + LONG_NAME[151:], "Long", "2000-2-29", "n7", "A"),
    *(
        ("S9", "Bad", "Date", dob, "M3", None)
        for dob in ("", "1999", "2/3/99", "0000-01-01", "1999-01-02 ", None)
    ),
    ("", "Empty", "Id", "22/08/1998", "", "C"),
    (None, "ann", "lee", "1998-08-22", "C1", "A"),
    (None, "No", "Body", None, "Z1", "A"),
    (None, None, None, None, None, None),
    (None, None, None, None, None, None),
]

NEW_STUDENT = [
    ("S1", "Ann", "Married", date(1998, 8, 22)),
    ("S3", "Ann", "Lee", date(1998, 8, 22)),
    ("S5", None, None, None),
    ("N1", "ann", "MARRIED", date(1998, 8, 22)),
    ("N1", "Ann", "Again", date(1998, 8, 22)),
    ("N2", "Ann", "Again", date(1998, 8, 22)),
    ("N2", "Ann", "Again", date(1998, 8, 22)),
    (None, "No", "Id", date(2001, 1, 2)),
]

RESTAURANT = [
    *(
        (restaurant_id, "taco,soda,fries,burger,melt")
        for restaurant_id in (1, 2, BIG_ID)
    ),
    (3, "MELT, burger ,Fries,soda,taco,taco,crêpe"),
    (4, "taco,soda,fries"),
    (4, "burger,melt,CRÊPE,豆腐"),
    (5, "a,,a,"),
    (6, ""),
    (7, None),
    (8, "taco\t, "),
    (None, "taco,soda"),
]

EMPLOYEE = [
    (employer, salary and Decimal(salary), "Made", "Up")
    for employer, salaries in {
        1: ["1", "1", "2", None],
        2: ["-1", "-1", "0"],
        4: [None],
        99: ["10.01", "20.02"],
        BIG_ID: ["9999999999999999.99", "9999999999999999.98"],
        None: ["5", "7", "100", "7"],
    }.items()
    for salary in salaries
]

STUDENT_UPDATES = [
    (1, "S1", "Ann", "Lee", "08/22/1998", feed_timestamp(0), feed_timestamp(0)),
    (2, "S1", "Ann", "Lee", "1998-8-22", feed_timestamp(30), feed_timestamp(30)),
    (3, "S1", "Ann", "Late", "1998-08-22", feed_timestamp(10), feed_timestamp(100)),
    (3, "S1", "Ann", "Late", "1998-08-22", feed_timestamp(10), feed_timestamp(100)),
    (5, "S2", "Tie", "First", "2/3/99", feed_timestamp(50), feed_timestamp(50)),
    (BIG_ID, "S2", None, None, None, feed_timestamp(50), feed_timestamp(51)),
    (6, "S3", None, None, None, feed_timestamp(1), feed_timestamp(75)),
    (7, "S3", None, None, "unknown", feed_timestamp(2), feed_timestamp(2)),
    (8, None, "No", "Id", None, feed_timestamp(3), feed_timestamp(3)),
]

ENROLLMENT_UPDATES = [
    (1, "S1", "C1", None, "drop", feed_timestamp(24), feed_timestamp(24)),
    (2, "S1", "C1", None, "add", feed_timestamp(0), feed_timestamp(100)),
    (2, "S1", "C1", None, "add", feed_timestamp(0), feed_timestamp(100)),
    (3, "S1", "C1", None, "add", feed_timestamp(23), feed_timestamp(47)),
    (4, "S2", "C1", None, "add", feed_timestamp(30), feed_timestamp(54.001)),
    (5, "S2", "C1", None, "drop", feed_timestamp(30), feed_timestamp(30)),
    (6, "S2", "C1", None, "drop", feed_timestamp(54.001), feed_timestamp(55)),
    (BIG_ID, "S2", "C1", "B", "grade", feed_timestamp(54.001), feed_timestamp(75)),
    (7, "N9", "Z1-A", None, "grade", feed_timestamp(5), feed_timestamp(5)),
    (8, "S3", "M3", None, "DROP", feed_timestamp(6), feed_timestamp(6)),
    (9, "S3", "M3", None, None, feed_timestamp(7), feed_timestamp(80)),
    (10, None, "M3", None, "add", feed_timestamp(8), feed_timestamp(1)),
    (11, "S3", None, None, "drop", feed_timestamp(9), feed_timestamp(9)),
]

DEPT_ALIAS = [
    ("CS", "Computer Science"),
    ("CS", "Computer Science"),
    ("Math", "Mathematics"),
    (" Econ ", "Economics"),
    ("Geo", "Geology"),
    ("GEO", "Geography"),
    ("TBD", None),
    (None, "Biology"),
]

EDGE_CASE_ROWS = {
    "academy_award": ACADEMY_AWARD,
    "award_lines": [(line,) for line in AWARD_LINES],
    "current_student": CURRENT_STUDENT,
    "dept_alias": DEPT_ALIAS,
    "employee": EMPLOYEE,
    "enrollment_updates": ENROLLMENT_UPDATES,
    "new_student": NEW_STUDENT,
    "raw_class": RAW_CLASS,
    "restaurant": RESTAURANT,
    "student_updates": STUDENT_UPDATES,
}
