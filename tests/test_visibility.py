"""Each viewer's users, reports and notifications, for every role."""

import pytest

from wastelytics.operators.visibility import visibility_grants, visible_to


@pytest.fixture(scope="module")
def tables(spark):
    """A few users with each role, and rows of theirs, of others and of nobody, made up for the test."""
    users = spark.createDataFrame([(n, f"u{n}@example.org") for n in range(1, 7)], "key_user long, email string")
    reports = spark.createDataFrame([(10, 1), (11, 1), (12, 2), (13, None), (14, 6)], "key_signalement long, user_id long")
    notes = spark.createDataFrame([(20, 1), (21, None), (22, 3), (23, 6)], "key_notification long, user_id long")
    roles = spark.createDataFrame([(1, 1), (2, 2), (2, 1), (3, 3), (4, 4), (4, 1)], "user_key long, role_key long")
    rows = {"users": users, "signalements": reports, "notifications": notes}
    keys = {"users": "key_user", "signalements": "key_signalement", "notifications": "key_notification"}
    viewers = users.where("key_user < 7").selectExpr("key_user as viewer_id")
    return rows, keys, visibility_grants(rows, keys, viewers.union(viewers), roles).cache()


EVERYONE, ALL_REPORTS, ALL_NOTES = {1, 2, 3, 4, 5, 6}, {10, 11, 12, 13, 14}, {20, 21, 22, 23}
EXPECTED = {
    1: ({1}, {10, 11}, {20, 21}), 2: ({2}, ALL_REPORTS, {21}), 3: (EVERYONE, ALL_REPORTS, {21, 22}), 4: (EVERYONE, ALL_REPORTS, ALL_NOTES),
    5: ({5}, set(), {21}), 6: ({6}, {14}, {21, 23}),  # these two have no role
}


@pytest.mark.parametrize("viewer", EXPECTED)
def test_rows_of_a_viewer(tables, viewer):
    rows, keys, grants = tables
    for kind, expected in zip(rows, EXPECTED[viewer]):
        found = [r[keys[kind]] for r in visible_to(grants, kind, rows[kind], keys[kind], viewer).collect()]
        assert sorted(found) == sorted(expected)


def test_no_row_is_copied_for_each_viewer(tables):
    _, _, grants = tables
    assert grants.count() == grants.distinct().count() == 2 + 3 + 1 + 4 + 3 + 1 + 3
