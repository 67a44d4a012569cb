from riskloom.operators.components import connected_components
from riskloom.operators.devices import find_device_groups, propagate_risk
from tests.support import (
    assert_rows_equal,
    collect_column,
    payment,
    make_transactions_df,
)


def make_device_payment(customer_id, device, flag=0):
    return payment(None, customer_id=customer_id, device_info=device, fraud_flag=flag)


def test_long_chain_and_large_star_each_form_one_component(spark):
    chain_df = spark.range(3000).selectExpr("id AS a", "id + 1 AS b")
    star_df = spark.range(10_001, 15_000).selectExpr("id AS a", "10000L AS b")
    components_df = connected_components(chain_df.union(star_df))
    assert sorted(
        collect_column(components_df.groupBy("component").count(), "count")
    ) == [3001, 5000]


def test_device_groups_exclude_devices_with_more_than_twenty_customers(spark):
    rows = [make_device_payment(f"A{n:02}", "tablet") for n in range(20)]
    rows += [make_device_payment(f"B{n}", "till") for n in range(21)]
    groups_df = find_device_groups(
        make_transactions_df(spark, [*rows, make_device_payment("A07", None, flag=1)])
    )
    assert_rows_equal(groups_df, [(f"A{n:02}", "A00", 20, 1) for n in range(20)])


def test_propagate_risk_deduplicates_edges_from_multiple_shared_devices(spark):
    rows = [
        make_device_payment("A", "x", 1),
        make_device_payment("A", "y", 1),
        make_device_payment("B", "x"),
        make_device_payment("B", "y"),
        make_device_payment("B", "z"),
    ]
    risks_df = propagate_risk(
        make_transactions_df(
            spark,
            [*rows, make_device_payment("C", "z"), make_device_payment("D", "own", 1)],
        ),
        steps=1,
    )
    expected = [
        ("A", 1.0, 1, 0.5),
        ("B", 0.0, 2, 0.25),
        ("C", 0.0, 1, 0.0),
        ("D", 1.0, 0, 1.0),
    ]
    assert_rows_equal(risks_df, expected)
