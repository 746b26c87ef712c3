"""Tournament reports on a few made-up matches, with results worked out by hand."""

from types import SimpleNamespace

import pytest

from tidemark.plans import tournament


@pytest.fixture(scope="module")
def matches(spark):
    def table(rows, schema):
        return spark.createDataFrame(rows, schema)

    return SimpleNamespace(
        # 1: won by one goal. 2: by two. 3: by one, but on penalties. 4: a draw. 5: no score known.
        match_details=table(
            [(1, 10, "W", "N", 2), (1, 11, "L", "N", 1), (2, 10, "W", "N", 3), (2, 12, "L", "N", 1),
             (3, 11, "W", "P", 2), (3, 12, "L", "P", 1), (4, 10, "D", "N", 0), (4, 11, "D", "N", 0),
             (5, 10, "W", "N", None), (5, 12, "L", "N", 0), (None, 10, "W", "N", 1),
             (None, 11, "L", "N", 0)],
            "match_no int, team_id int, win_lose string, decided_by string, goal_score int"),
        match_mast=table([(1, 7, 1), (2, 7, 1), (3, 8, 2), (4, None, 1)],
                         "match_no int, referee_id int, venue_id int"),
        player_booked=table([(1,), (1,), (3,), (3,), (None,)], "match_no int"),
        referee_mast=table([(7, "Ann"), (8, "Bo"), (9, "Cy")], "referee_id int, referee_name string"),
        soccer_venue=table([(1, "North"), (2, "South")], "venue_id int, venue_name string"))


def test_one_goal_wins(matches):
    assert [tuple(r) for r in tournament.one_goal_wins(matches).collect()] == [(1,)]
    matches = SimpleNamespace(match_details=matches.match_details.limit(0))
    assert [tuple(r) for r in tournament.one_goal_wins(matches).collect()] == [(0,)]


def test_bookings_by_referee(matches):
    found = tournament.bookings_by_referee(matches).collect()
    assert [tuple(r) for r in found] == [(7, "Ann", 2), (8, "Bo", 2), (9, "Cy", 0)]
    found = tournament.bookings_by_referee(matches, count_unmatched=True).collect()
    assert [tuple(r) for r in found] == [(7, "Ann", 3), (8, "Bo", 2), (9, "Cy", 1)]
    assert {r.referee_id for r in tournament.top_booking_referees(matches).collect()} == {7, 8}


def test_referee_venue_matches(matches):
    found = {tuple(r) for r in tournament.referee_venue_matches(matches).collect()}
    assert found == {("Ann", "North", 2), ("Bo", "South", 1)}
