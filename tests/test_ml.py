import pytest
from pyspark.ml import Pipeline, PipelineModel

from shopstrata.ml import Autoencoder, DensitySegments, QuartileScaler, ShopFeatures
from shopstrata.operators.autoencoder.representation import Representation
from shopstrata.operators.eligibility import EligibilityRule
from shopstrata.operators.features import build_eligible_features
from shopstrata.queries.tables import Tables
from tests.brute_force import Hdbscan
from tests.comparing import as_arrays, sorted_rows


def test_reloaded_pipeline_matches_brute_force_clustering_of_embeddings(
    spark, small_data, tmp_path
):
    sales_df = Tables(spark, small_data).sales()
    clusterer = DensitySegments()
    stages = [
        ShopFeatures(min_tenure_years=0.5),
        QuartileScaler(),
        Autoencoder(latent_size=3, max_epochs=2),
        clusterer,
    ]
    Pipeline(stages=stages).fit(sales_df, {clusterer.min_cluster_size: 6}).save(
        str(tmp_path / "model")
    )
    model = PipelineModel.load(str(tmp_path / "model"))

    representation = Representation(model.stages[1].fitted, model.stages[2].fitted)
    ids, points = as_arrays(
        representation.embed(build_eligible_features(sales_df, EligibilityRule(0.5)))
    )
    expected = Hdbscan(points, 6).assign(points)
    assert points.shape[1] == 3 and max(expected)[0] > 0
    assert sorted_rows(model.transform(sales_df)) == [
        (shop_id, *score) for shop_id, score in zip(ids, expected, strict=True)
    ]


def test_unfitted_stage_params_survive_save_and_load(spark, tmp_path):
    Pipeline(stages=[Autoencoder(seed=7), DensitySegments(min_samples=4)]).save(
        str(tmp_path / "stages")
    )
    autoencoder, clusterer = Pipeline.load(str(tmp_path / "stages")).getStages()
    assert (
        autoencoder.getOrDefault("seed"),
        autoencoder.getOrDefault("latent_size"),
    ) == (7, 5)
    assert (
        clusterer.getOrDefault("min_samples"),
        clusterer.getOrDefault("min_cluster_size"),
    ) == (4, 50)


def test_scaler_scales_all_columns_except_id(spark):
    features_df = spark.range(1, 6).selectExpr(
        "id AS shop_id", "double(id) AS visits", "7 AS floors"
    )
    scaled_df = QuartileScaler().fit(features_df).transform(features_df)
    assert sorted_rows(scaled_df) == [
        (shop_id, [(shop_id - 3) / 2, 0.0]) for shop_id in range(1, 6)
    ]


def test_rejects_unknown_param():
    with pytest.raises(AttributeError, match="epochs"):
        Autoencoder(epochs=3)
