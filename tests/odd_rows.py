"""Synthetic edge-case rows appended to the small test tables."""

from datetime import UTC, date, datetime, timedelta

from tests.support import answer, question

BASE_ID = 7 * 10**17
HOT_THREAD_ID = BASE_ID + 1_000


def make_update(
    update_id, record, offset_minutes, arrival_delay=timedelta(0), deleted=False
) -> tuple:
    """Build a change record with an event time ``offset_minutes`` after 23:00 UTC."""
    changed_at = datetime(2024, 2, 28, 23, tzinfo=UTC) + timedelta(
        minutes=offset_minutes
    )
    return (update_id, changed_at, changed_at + arrival_delay, deleted, *record)


POSTINGS = [
    # One id shared by exact duplicates, two languages, a null tag and another posting type.
    *[question(BASE_ID, "Perl", accepted=BASE_ID + 2)] * 3,
    question(BASE_ID, "Ruby", accepted=BASE_ID + 1),
    question(BASE_ID, None),
    (BASE_ID, 5, None, None, 0, "Perl"),
    # All answer scores are negative, and one answer appears with two different scores.
    answer(BASE_ID + 1, BASE_ID, -4),
    answer(BASE_ID + 1, BASE_ID, -1),
    answer(BASE_ID + 2, BASE_ID, -1, "Java"),
    # Invalid parents: a self-reference, another answer, a nonexistent id and null.
    answer(BASE_ID + 3, BASE_ID + 3, 1),
    answer(BASE_ID + 4, BASE_ID + 1, 1),
    answer(BASE_ID + 5, -77, 1),
    answer(BASE_ID + 6, None, 1),
    answer(BASE_ID + 6, None, 8),
    # Minimum and maximum bigint ids, and a question that shares its id with its answer.
    question(-(2**63), "Groovy", parent=BASE_ID),
    answer(2**63 - 1, -(2**63), 3_000_000),
    question(0, "Scala"),
    answer(0, 0, 12),
    # Tags that do not exactly match a language name.
    *(
        record
        for index, tag in enumerate(
            ["", " ", '" jAVA "', "Java\t", "|", "c#|C#| css", "HASKELL"]
        )
        for record in (
            question(BASE_ID + 10 + index, tag),
            answer(BASE_ID + 30, BASE_ID + 10 + index, 2),
        )
    ),
    # Skew: a thread with a third of all rows (many duplicates) and a heavily duplicated question.
    question(HOT_THREAD_ID, "PHP", accepted=HOT_THREAD_ID + 7),
    *(answer(HOT_THREAD_ID + 1 + n, HOT_THREAD_ID, n % 50) for n in range(3_000)),
    *[answer(HOT_THREAD_ID + 1, HOT_THREAD_ID, 0)] * 3_000,
    *[question(BASE_ID + 40, "CSS")] * 4_000,
    answer(BASE_ID + 41, BASE_ID + 40, 5),
]

# Deliberately malformed lines mixed with valid ones.
LINES = [
    "",
    ",,,,,,",
    "1,2,,,,x",
    "1,+0005,-0,,-0007,Java,,",
    "1,5,0,,-7,Java",
    "2,6,,5,2147483647",
    "2,7,,5,2147483648",
    "2,7,,5,-2147483648,,,",
    "2,9223372036854775808,,5,1",
    "2,-9223372036854775808,,5,1,,x",
    "1,5,,,0,,ignored",
    "1,8,,,0\N{NEXT LINE}",
    "1,8,,,\N{ARABIC-INDIC DIGIT THREE}",
    "1,8,+,,0",
    "1,8,,1e3,0",
    "\N{BYTE ORDER MARK}1,8,,,0",
    "4294967297,8,,,0",
]

UPDATES = [
    # Two updates with the same timestamp; the one taking precedence arrives first, in duplicate.
    *[make_update(BASE_ID + 2, question(BASE_ID, "Scala", 4), 0)] * 2,
    make_update(BASE_ID + 1, question(BASE_ID, "CSS", 9), 0, timedelta(days=3)),
    # An older, late-arriving update must not undo a delete, but a newer update does.
    make_update(BASE_ID + 4, answer(BASE_ID + 2, BASE_ID, -1), 30, deleted=True),
    make_update(BASE_ID + 3, answer(BASE_ID + 2, BASE_ID, 99), 20, timedelta(days=5)),
    make_update(BASE_ID + 5, answer(BASE_ID + 41, BASE_ID + 40, 5), 40, deleted=True),
    make_update(BASE_ID + 6, answer(BASE_ID + 41, 0, 40), 70, timedelta(hours=1)),
    make_update(
        BASE_ID + 7, answer(BASE_ID + 50, 0, 3), 59, timedelta(hours=1, microseconds=1)
    ),
    make_update(BASE_ID + 8, question(BASE_ID + 60), 1, deleted=True),
    make_update(BASE_ID + 9, question(-(2**63)), 1, deleted=True),
    *(
        make_update(
            HOT_THREAD_ID + n, answer(HOT_THREAD_ID + 9, HOT_THREAD_ID, n), n % 90
        )
        for n in range(400)
    ),
]

ARCHIVE = [
    (BASE_ID, []),
    (BASE_ID + 1, [None, (None, answer(1, 2, 3)), (question(BASE_ID + 1), None)]),
    (
        BASE_ID + 2,
        [(question(BASE_ID + 2), answer(1, 2, None)), ((None,) * 6, answer(1, 2, -3))],
    ),
    (BASE_ID + 3, [(question(BASE_ID + 2), answer(1, 2, 4))]),
    (BASE_ID + 4, [(question(BASE_ID + 2, "java"), answer(1, 2, 1))]),
]

# Out-of-vocabulary languages with one, two and three distinct scores; a tie; extreme outliers.
POINTS = [
    (
        BASE_ID + index,
        label_index,
        score,
        date(2022, 12, 31) + timedelta(days=400 * (index % 2)),
    )
    for index, (label_index, score) in enumerate(
        [
            *[(15, -3)] * 3,
            *[(-1, -3), (-1, -4)] * 2,
            *[(17, 0), (17, 10), (17, 20)],
            *[(18, 0), (18, 1), (18, 2), (18, 3)],
            *[(3, 10**9), (3, -(10**9))],
        ]
    )
]

EDGE_CASE_ROWS = {
    "postings": POSTINGS,
    "posting_lines": [
        (BASE_ID + n, f"odd {n % 3}.csv", line) for n, line in enumerate(LINES)
    ],
    "posting_updates": UPDATES,
    "thread_archive": ARCHIVE,
    "score_points": POINTS,
}
