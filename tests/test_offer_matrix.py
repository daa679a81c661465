"""Test that the offer-by-customer matrix is materialized once and not recomputed on each read."""

from demandlake.operators import offers
from demandlake.operators.purchases import assign_single_cluster
from tests.support import traffic


def test_reading_cells_does_not_recompute_joins(spark, nothing_fits_a_broadcast):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    purchases_df = session.range(600).selectExpr(
        "string(id % 20) AS offer", "string(id div 3) AS customer_id"
    )
    matrix = offers.build_offer_matrix(assign_single_cluster(purchases_df))
    with traffic(session) as io_metrics:
        assert len(matrix.cells.collect()) == 600
    assert io_metrics["shuffled"] == 0
