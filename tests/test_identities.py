"""Connected components and the people that they find behind accounts."""

from starling.operators.components import connected_components
from starling.plans.identities import people


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 101)], "a BIGINT, b BIGINT")
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert roots == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}
    assert connected_components(links.limit(0)).count() == 0


def test_accounts_with_a_chain_of_shared_addresses_are_one_person(spark):
    # made-up addresses
    rows = [(1, "a@x.test"), (1, " B@x.test "), (5, "b@X.test"), (5, "c@x.test"), (3, "c@x.test"), (7, None), (8, None), (9, ""), (10, "  "), (2, "d@x.test"), (2, "d@x.test")]
    rows += [(100 + i, "office@x.test") for i in range(50)]
    found = {r["customer_id"]: (r["person_id"], r["accounts"]) for r in people(spark.createDataFrame(rows, "customer_id BIGINT, email STRING")).collect()}
    alone = {i: (i, 1) for i in (2, 7, 8, 9, 10)}
    assert found == {**{i: (1, 3) for i in (1, 3, 5)}, **alone, **{100 + i: (100, 50) for i in range(50)}}
