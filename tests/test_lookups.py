"""Natural-key lookups: found, missing and ambiguous keys, repeated on either side."""
from quire.operators.pages import row_labels


def test_row_labels(spark):
    categories = spark.createDataFrame([(1, "News")], "id long, name string")
    posts = spark.createDataFrame(
        [(10, "Hello", "published"), (11, "Soon", "draft"), (12, "Odd", "archived")],
        "id long, title string, status string",
    )
    comments = spark.createDataFrame([(5, 10, "Ann"), (6, 99, None)], "id long, post_id long, name string")
    profiles = spark.createDataFrame([(7, 3)], "id long, user_id long")
    users = spark.createDataFrame([(3, "bob", "b@example.org")], "id long, username string, email string")
    got = sorted((
        (r.table_name, r.id, r.label, r.status_label)
        for r in row_labels(categories, posts, comments, profiles, users).collect()
    ), key=repr)
    assert got == sorted(
        [
            ("category", 1, "News", None),
            ("post", 10, "Hello", "Published"),
            ("post", 11, "Soon", "Draft"),
            ("post", 12, "Odd", "archived"),
            ("comment", 5, "Comment by Ann on Hello", None),
            ("comment", 6, None, None),
            ("profile", 7, "bob's Profile", None),
            ("user", 3, "bob", None),
        ],
        key=repr,
    )
