"""Contact cards on hand-made records, and the laws the card job keeps."""

from pyspark.sql import functions as F

from ledgerline.operators import contacts as C
from ledgerline.operators.graph import connected_components

SCHEMA = "uid string, con_type string, contact string"

# Made-up contact records covering each rule of the card job.
RECORDS = [
    ("u1", "TEL", "111"), ("u1", "TEL", "111"), ("u1", "MOB", "111"), ("u1", "HOME", "1 Elm St"),
    ("u2", "OTH", "222"),
    ("u3", "tel", "333"), ("u3", None, "2 Oak Rd, Flat 4"),
    ("u4", "TEL", "-"), ("u4", "HOME", ""),
    ("u5", "TEL", " "),
    ("u6", "TEL", None),
    (None, "TEL", "777"),
]


def test_cards_follow_every_rule(spark):
    cards = C.contact_cards(spark.createDataFrame(RECORDS, SCHEMA))
    got = {r.uid: (r.contact_phone, r.contact_address) for r in cards.collect()}
    assert got == {"u1": ("111,111", "1 Elm St"), "u2": ("222", ""), "u3": ("", "2 Oak Rd, Flat 4,333"),
                   "u5": (" ", "")}


def test_rejects_and_accepted_rows_make_up_the_input(spark):
    df = spark.createDataFrame(RECORDS, SCHEMA)
    good, bad = C.split_null_uid(df)
    assert bad.count() == 1 and set(bad.columns) == set(df.columns) | {"reason"}
    assert good.count() + bad.count() == df.count()


def test_cards_ignore_row_order_and_partitioning(spark):
    df = spark.createDataFrame(RECORDS * 3, SCHEMA)
    a = sorted(C.contact_cards(df).collect())
    b = sorted(C.contact_cards(df.repartition(7).orderBy(F.rand(3))).collect())
    assert a == b


def test_distinct_is_idempotent(spark):
    df = spark.createDataFrame(RECORDS, SCHEMA)
    once = C.distinct_contacts(df)
    assert sorted(once.collect(), key=repr) == sorted(C.distinct_contacts(once).collect(), key=repr)


def test_changes_applied_to_old_cards_give_new_cards(spark):
    # Made-up records: one changes after the cutoff, one is new, one has no time at all.
    rows = [("u1", "TEL", "1", "2026-01-05 00:00:00"), ("u1", "TEL", "2", "2026-02-05 00:00:00"),
            ("u2", "HOME", "a", "2026-02-05 00:00:00"), ("u3", "MOB", "3", None)]
    df = spark.createDataFrame(rows, "uid string, con_type string, contact string, t string") \
        .select("uid", "con_type", "contact", F.to_timestamp("t").alias("update_date"),
                F.lit(None).cast("timestamp").alias("create_date"))
    old = C.contact_cards(df.where(F.coalesce(C.row_time(df) < F.lit("2026-02-01").cast("timestamp"), F.lit(True))))
    changes = C.card_changes(df, "2026-02-01T00:00:00Z")
    assert {(r.uid, r.action) for r in changes.collect()} == {("u1", "update"), ("u2", "insert")}
    merged = C.apply_card_changes(old, changes)
    assert sorted(merged.collect()) == sorted(C.contact_cards(df).collect())
    assert sorted(C.apply_card_changes(merged, changes).collect()) == sorted(merged.collect())


def _union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_components_match_union_find_on_long_chains(spark):
    nodes = [f"n{i:04d}" for i in range(300)]
    edges = [(nodes[i], nodes[i + 1]) for i in range(0, 150)]            # one chain of 151 nodes
    edges += [(nodes[200], nodes[j]) for j in range(201, 240)]           # a hub
    edges += [(nodes[299], nodes[250]), (nodes[250], nodes[260])]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(edges, "src string, dst string"))
    assert {r.node: r.component for r in got.collect()} == _union_find(edges, nodes)


def test_union_of_channel_lists_equals_fused_cards(spark):
    df = spark.createDataFrame(RECORDS, SCHEMA)
    lists = C.contact_lists(df)
    unioned = C.union_channels(lists.where("channel = 'phone'"), lists.where("channel = 'address'"))
    assert sorted(unioned.collect()) == sorted(C.contact_cards(df).collect())
