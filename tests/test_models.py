import numpy as np
import pytest
from pyspark.sql import functions as F

from feedmill.frames import create_local_df
from feedmill.models import linear
from feedmill.models.examples import ShareVectors, build_flag_examples
from feedmill.models.principal_components import fit_pca
from feedmill.models.recommender import Recommender
from feedmill.models.segments import segment_consumers
from feedmill.plans.modelling import jobs
from feedmill.sources.tables import FeedTables
from tests.support import AREA, current_consumers, make_feed, rows

EXAMPLES_SCHEMA = "flags array<int>, is_holdout boolean, label int"


@pytest.fixture(scope="module")
def people(large_data_dir):
    return current_consumers(large_data_dir)


def to_sorted_pandas(df):
    return df.toPandas().sort_values("consumer_key", ignore_index=True)


def make_feed_with_shares(spark, values):
    return make_feed(
        spark, [{"key": f"k{n}", "share_pct": value} for n, value in enumerate(values)]
    )


def test_response_model_meets_auc_threshold_and_saved_model_reproduces_scores(
    spark, large_data_dir, tmp_path
):
    scored = to_sorted_pandas(
        jobs.mail_response_model(spark, large_data_dir, str(tmp_path))
    )
    assert scored.score.between(0, 1).all()
    assert (scored.is_holdout == scored.consumer_key.str[-1].isin(list("012"))).all()
    negative_scores, positive_scores = (
        scored.query(f"is_holdout and label == {n}").score.values for n in (0, 1)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.66
    reported_metrics = dict(
        spark.read.parquet(f"{tmp_path}/response_model_quality").collect()
    )
    assert reported_metrics["auc"] == pytest.approx(auc, abs=0.005)

    tables = FeedTables(spark, large_data_dir)
    reversed_features = tables.dictionary.subject("hshld_int_dtl").attributes[::-1]
    score = linear.FlagModel.load(spark, f"{tmp_path}/response_model").probability(
        reversed_features
    )
    rescored_df = build_flag_examples(
        tables.current_rows, reversed_features
    ).withColumn("score", score)
    assert to_sorted_pandas(rescored_df).score.values == pytest.approx(
        scored.score.values
    )


def test_birth_year_imputation_beats_mean_baseline(spark, large_data_dir, people):
    predictions = to_sorted_pandas(jobs.impute_birth_year(spark, large_data_dir))
    assert list(predictions.consumer_key) == list(people.keys)
    assert predictions.predicted_year.between(1900, 2024).all()
    holdout = predictions.query("is_holdout").dropna()
    baseline_residuals = (
        holdout.known_year - predictions.query("not is_holdout").known_year.mean()
    )
    model_residuals = holdout.known_year - holdout.predicted_year
    assert np.linalg.norm(model_residuals) <= 0.88 * np.linalg.norm(baseline_residuals)


def test_holdout_labels_do_not_leak_into_training(spark):
    labelled = [([0], 1), ([0, 1], 1), ([1], 0), ([], 0), ([], None)]
    training_rows = [(flags, False, label) for flags, label in labelled]
    negative_holdout_df, positive_holdout_df = (
        create_local_df(
            spark, training_rows + [([1], True, label)] * 9, EXAMPLES_SCHEMA
        )
        for label in (0, 1)
    )
    for fit in (
        linear.fit_classifier,
        lambda *args: linear.fit_regression(*args, default=0),
    ):
        model = fit(negative_holdout_df, AREA.flags)
        assert model.weights["a flag"] > 0
        assert fit(positive_holdout_df, AREA.flags).weights == pytest.approx(
            model.weights, abs=1e-9
        )


@pytest.mark.parametrize("examples", [[], [([0], False, 1)] * 2])
def test_models_are_constant_for_empty_or_single_label_data(spark, examples):
    examples_df = create_local_df(spark, examples, EXAMPLES_SCHEMA)
    assert linear.fit_classifier(examples_df, AREA.flags).weights == {}
    assert linear.fit_regression(
        examples_df, AREA.flags, default=1
    ) == linear.FlagModel(1, {})
    assert (
        linear.evaluate_classifier(examples_df.withColumn("score", F.lit(0.5)))["auc"]
        is None
    )


def test_segments_are_compact_and_nearly_converged(
    spark, large_data_dir, dictionary, people, tmp_path
):
    shares = people.shares(dictionary.subject("hshld_pct_dtl").shares)
    members = to_sorted_pandas(
        jobs.neighbourhood_segments(spark, large_data_dir, str(tmp_path))
    )
    segment_ids = members.segment.values
    centroids = np.array(
        [shares[segment_ids == segment_id].mean(axis=0) for segment_id in range(8)]
    )
    squared_distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert members.squared_distance.values == pytest.approx(
        squared_distances[range(len(segment_ids)), segment_ids]
    )
    assert (squared_distances.argmin(axis=1) == segment_ids).mean() >= 0.95
    assert (
        members.squared_distance.sum()
        <= 0.5 * ((shares - shares.mean(axis=0)) ** 2).sum()
    )
    _, sizes, stored_centroids = zip(*rows(spark.read.parquet(f"{tmp_path}/segments")))
    assert list(sizes) == list(np.bincount(segment_ids))
    assert np.allclose(stored_centroids, centroids)


def test_principal_components_are_top_eigenvectors(
    spark, data_dir, dictionary, tmp_path
):
    attributes = dictionary.subject("poptn_dtl").shares
    shares = current_consumers(data_dir).shares(attributes)
    covariance = np.cov(shares.T)
    components = jobs.population_components(spark, data_dir, str(tmp_path)).toPandas()
    loadings = components.pivot(
        index="output_name", columns="component", values="loading"
    )
    axes = loadings.loc[[attribute.name for attribute in attributes]].values
    variances = components.groupby("component").component_variance.first().values
    assert np.allclose(variances, np.linalg.eigvalsh(covariance)[::-1][:5])
    assert np.allclose(covariance @ axes, axes * variances)
    assert np.allclose(axes.T @ axes, np.eye(5))
    assert np.allclose(
        components.variance_share, components.component_variance / covariance.trace()
    )
    scores = to_sorted_pandas(spark.read.parquet(f"{tmp_path}/component_scores")).drop(
        columns="consumer_key"
    )
    assert np.allclose(scores.values, (shares - shares.mean(axis=0)) @ axes)


@pytest.mark.parametrize("values", [[], ["0.1"], ["0.1", "0.1", "0.1", "7", None]])
def test_zero_variance_shares_yield_one_segment_and_no_components(spark, values):
    feed = make_feed_with_shares(spark, values)
    assert fit_pca(feed, AREA.shares, 1).loadings.isEmpty()
    members_df = segment_consumers(
        ShareVectors.of(feed, AREA.shares), 8, seed=1
    ).members
    assert rows(members_df, "segment", "squared_distance") == [
        (0, pytest.approx(0))
    ] * len(values)


def test_fewer_distinct_vectors_than_k_yields_one_segment_per_vector(spark):
    feed = make_feed_with_shares(spark, ["0.1", "0.1", "0.9"])
    segments_df = segment_consumers(
        ShareVectors.of(feed, AREA.shares), 8, seed=1
    ).segments
    assert rows(segments_df, "consumers", "mean_vector") == [(1, [0.9]), (2, [0.1])]


def test_recommendations_are_not_padded_with_purchased_items(spark):
    baskets_df = create_local_df(
        spark, zip([[0, 1]] * 5 + [[0], [2], [0, 1, 2]]), "flags array<int>"
    )
    recommendations_df = Recommender.fit(baskets_df, 3).recommend(
        baskets_df.distinct(), 5
    )
    assert rows(recommendations_df)[:3] == [
        ([0], [1, 2]),
        ([0, 1], [2]),
        ([0, 1, 2], []),
    ]


def test_recommendations_beat_popularity_baseline(
    spark, large_data_dir, dictionary, people
):
    purchase_flags = dictionary.subject("hshld_purchs_dtl").flags
    observed = people.flags(purchase_flags)
    holdout_items = {}
    for row, key in enumerate(people.keys):
        purchased = np.flatnonzero(observed[row])
        if key[-1] in "012" and len(purchased) > 1:
            holdout_items[row] = purchased[people.record_ids[row] % len(purchased)]
            observed[row, holdout_items[row]] = 0

    item_index = {
        attribute.name: index for index, attribute in enumerate(purchase_flags)
    }
    recommendations = {key: [] for key in people.keys}
    for key, rank, name in rows(
        jobs.recommend_purchase_categories(spark, large_data_dir)
    ):
        recommendations[key].append(item_index[name])
        assert rank == len(set(recommendations[key]))
    for key, purchased in zip(people.keys, observed):
        assert (
            len(recommendations[key]) == (5 if purchased.any() else 0)
            and not purchased[recommendations[key]].any()
        )

    popular_items = np.argsort(-observed.sum(axis=0) * (1 - observed), axis=1)[:, :5]
    hits = sum(
        item in recommendations[people.keys[row]] for row, item in holdout_items.items()
    )
    assert hits >= 1.1 * sum(
        item in popular_items[row] for row, item in holdout_items.items()
    )
