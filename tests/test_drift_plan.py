from shopstrata.operators.autoencoder.network import Network
from shopstrata.operators.autoencoder.representation import Representation
from shopstrata.operators.drift import compute_embedding_drift
from shopstrata.operators.scaling import RobustScaler
from shopstrata.schema import FEATURES
from tests.comparing import physical_plan


def test_embedding_drift_plan_has_no_broadcast(spark):
    features_df = spark.range(200_000).selectExpr(
        "id AS shop_id", *(f"double(id) AS {name}" for name in FEATURES)
    )
    representation = Representation(
        RobustScaler(tuple(FEATURES), (0.0,) * 29, (1.0,) * 29), Network.fresh(29, 5, 0)
    )
    assert "Broadcast" not in physical_plan(
        compute_embedding_drift(features_df, features_df, representation)
    )
