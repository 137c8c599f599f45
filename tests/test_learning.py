"""Evaluate model predictions on rows held out from training."""

from collections import Counter
from math import isfinite
from pathlib import Path
from statistics import median

import pytest
from pyspark.sql import functions as F

from crisol.fields import ERP_NAME, WEB_NAME
from crisol.functions.values import unless_blank
from crisol.learning import category, matching, resolution, weight
from crisol.learning.anomalies import rank_anomalies
from crisol.queries import learned
from crisol.sources.tables import Tables
from tests.support import to_multiset, to_dicts, make_dataframe, golden


@pytest.fixture(scope="module")
def tables(spark, sample_dir):
    return Tables(spark, sample_dir)


def f1_score(outcomes):
    """Compute the F1 score from (label, prediction) pairs."""
    counts = Counter(outcomes)
    true_positives = counts[True, True]
    return (
        2
        * true_positives
        / (2 * true_positives + counts[True, False] + counts[False, True])
    )


def test_category_model_beats_majority_baseline_and_ignores_case_and_held_out_labels(
    spark, tables, tmp_path
):
    predictions_df = learned.learn_category(spark, tables.folder)
    labelled_rows = to_dicts(predictions_df.filter("actual_category IS NOT NULL"))
    train_counts = Counter(
        row["actual_category"] for row in labelled_rows if not row["held_out"]
    )
    held_out_rows = [row for row in labelled_rows if row["held_out"]]
    n_errors = sum(
        row["predicted_category"] != row["actual_category"] for row in held_out_rows
    )
    majority_class = max(train_counts, key=train_counts.get)
    assert 2 * n_errors <= sum(
        row["actual_category"] != majority_class for row in held_out_rows
    )

    corrupted_df = category.prepare_examples(tables.golden()).withColumn(
        "actual_category", F.expr("IF(held_out, 'wrong', actual_category)")
    )
    category.train(corrupted_df, str(tmp_path / "model"))
    new_predictions_df = category.predict(
        corrupted_df.withColumn(ERP_NAME, F.lower(ERP_NAME)), str(tmp_path / "model")
    )
    assert to_multiset(new_predictions_df, "_id", "predicted_category") == to_multiset(
        predictions_df, "_id", "predicted_category"
    )


def test_weight_model_beats_constant_density_baseline_and_ignores_held_out_labels(
    spark, tables
):
    predictions_df = learned.learn_gross_weight(spark, tables.folder)
    labelled_rows = to_dicts(predictions_df.filter("weight_g IS NOT NULL"))
    density = median(
        row["weight_g"] / row["volume_cm3"]
        for row in labelled_rows
        if not row["held_out"]
    )

    def median_relative_error(predict):
        return median(
            abs(predict(row) / row["weight_g"] - 1)
            for row in labelled_rows
            if row["held_out"]
        )

    assert 2 * median_relative_error(
        lambda row: row["predicted_g"]
    ) <= median_relative_error(lambda row: row["volume_cm3"] * density)

    corrupted_df = weight.measured_records(tables.golden()).withColumn(
        "weight_g", F.expr("IF(held_out, 1e9, weight_g)")
    )
    new_predictions_df = weight.predict(corrupted_df, weight.train(corrupted_df))
    assert to_multiset(new_predictions_df, "_id", "predicted_g") == to_multiset(
        predictions_df, "_id", "predicted_g"
    )


@pytest.fixture(scope="module")
def many_labels(spark, sample_dir):
    """Return the larger dataset: label noise dominates scores on the sample's 83 held-out pairs."""
    return Tables(spark, str(Path(sample_dir).with_name("sf0.1")))


@pytest.fixture(scope="module")
def profiles(many_labels):
    return matching.build_profiles(many_labels.golden())


@pytest.fixture(scope="module")
def matcher(many_labels, profiles, tmp_path_factory):
    """Train a model with all held-out labels flipped; return the labelled pairs and model path."""
    pairs_df = matching.prepare_labelled_pairs(
        many_labels.read("match_labels"), profiles
    )
    model_path = str(tmp_path_factory.mktemp("matcher") / "model")
    matching.train(
        pairs_df.withColumn("same_product", F.expr("same_product <> held_out")),
        model_path,
    )
    return pairs_df, model_path


def test_match_scores_are_accurate_symmetric_and_free_of_label_leakage(
    many_labels, profiles, matcher
):
    scored_df = learned.learn_duplicate_match(many_labels.spark, many_labels.folder)
    held_out_df = scored_df.filter("held_out AND same_product IS NOT NULL")
    assert f1_score(to_multiset(held_out_df, "same_product", "predicted")) >= 0.9

    swapped_df = many_labels.read("match_labels").selectExpr(
        "label_id", "id_b AS id_a", "id_a AS id_b"
    )
    rescored_df = matching.score(
        matching.compute_pair_features(swapped_df, profiles, "label_id"), matcher[1]
    )
    scores = dict(list(to_multiset(scored_df, "label_id", "match_score")))
    assert dict(
        list(to_multiset(rescored_df, "label_id", "match_score"))
    ) == pytest.approx(scores)


def test_entity_resolution_agrees_with_held_out_labels(many_labels, profiles, matcher):
    pairs_df, model_path = matcher
    resolved_df = resolution.resolve_entities(
        many_labels.golden(), profiles, model_path
    )
    clusters = dict(list(to_multiset(resolved_df, "_id", "cluster_id")))
    assert len(clusters) == many_labels.golden().count()
    held_out_pairs = to_dicts(
        pairs_df.filter("held_out AND same_product IS NOT NULL").drop("features")
    )
    outcomes = [
        (pair["same_product"], clusters[pair["id_a"]] == clusters[pair["id_b"]])
        for pair in held_out_pairs
    ]
    assert f1_score(outcomes) >= 0.9

    true_positives_df = matching.score(pairs_df, model_path).filter(
        "predicted AND same_product"
    )
    same_cluster = [
        clusters[id_a] == clusters[id_b]
        for id_a, id_b in to_multiset(true_positives_df, "id_a", "id_b")
    ]
    assert sum(same_cluster) >= 0.99 * len(same_cluster)


def test_blocking_pairs_all_members_and_splits_oversized_blocks(spark):
    names = ["RELOJ", "CREMA FACIAL NOCHE", "NOCHE CREMA FACIAL"]
    oversized_block = [
        {"codcuc": "shared", "codlinea": str(n // 2), "pesobruto": str(n)}
        for n in range(40)
    ]
    name_block = [{ERP_NAME: "GEL", "codsap": str(n)} for n in range(30)]
    barcode_block = [{"codean13": "4006381333931", ERP_NAME: name} for name in names]
    profiles = matching.build_profiles(
        golden(spark, *barcode_block, *oversized_block, *name_block)
    )
    candidates = to_multiset(resolution.generate_candidate_pairs(profiles.rows))
    pairs = [
        sorted(int(record_id.removeprefix("r")) for record_id in pair)
        for pair in candidates
    ]

    assert sorted(pair for pair in pairs if pair[0] <= 43) == [
        [1, 2],
        [1, 3],
        [2, 3],
        *([n, n + 1] for n in range(4, 44, 2)),
    ]
    assert {record_id for pair in pairs for record_id in pair} == set(
        range(1, 74)
    ) and len(pairs) == 23 + 29


def test_name_features_compare_whole_tokens(spark):
    names = [
        "Colonia Marina 100",
        "COL MARINA 100",
        "Colonia Marina 1000",
        "Collar Marfil 100",
    ]
    profiles = matching.build_profiles(
        golden(spark, *({WEB_NAME: name} for name in names))
    )
    pairs_df = make_dataframe(
        spark, ({"id_a": "r1", "id_b": f"r{n}"} for n in range(1, 5))
    )
    feature_rows = (
        matching.compute_pair_features(pairs_df, profiles, "id_b")
        .orderBy("id_b")
        .collect()
    )
    identical, abbreviated, different_size, different_words = (
        row.features for row in feature_rows
    )
    assert identical == abbreviated != different_size == different_words


def test_matcher_beats_barcode_baseline_with_a_few_hundred_labels(spark, tables):
    barcodes = dict(
        list(to_multiset(tables.golden().select("_id", unless_blank("codean13"))))
    )
    scored_df = learned.learn_duplicate_match(spark, tables.folder).drop("same_product")
    labelled_df = scored_df.join(tables.read("match_labels"), "label_id")
    held_out_pairs = to_dicts(
        labelled_df.filter("held_out AND same_product IS NOT NULL")
    )

    def has_same_barcode(pair):
        barcode_a = barcodes[pair["id_a"]]
        barcode_b = barcodes[pair["id_b"]]
        return barcode_a is not None and barcode_a == barcode_b

    baseline_f1 = f1_score(
        (pair["same_product"], has_same_barcode(pair)) for pair in held_out_pairs
    )
    assert (
        f1_score((pair["same_product"], pair["predicted"]) for pair in held_out_pairs)
        >= baseline_f1 + 0.3
    )


def test_unit_error_and_wrong_category_rank_as_top_anomalies(spark):
    base_record = {"codtipo": "cream", "codcategoria": "face", "unidadpeso": "G"}
    records_df = golden(
        spark,
        base_record | {"_id": "slip", "pesobruto": "52000"},
        base_record | {"_id": "misfiled", "pesobruto": "55", "codcategoria": "watches"},
        {"_id": "empty"},
        *(base_record | {"pesobruto": str(50 + n % 10)} for n in range(40)),
    )
    ranked = to_dicts(rank_anomalies(records_df).orderBy("review_rank"))
    assert [row["review_rank"] for row in ranked] == list(range(1, 44))
    reasons = [(row["_id"], row["reason"], row["n_odd_traits"]) for row in ranked[:2]]
    assert reasons == [("slip", "weight_g", 1), ("misfiled", "codcategoria", 1)]


def test_models_return_results_for_all_edge_case_records(spark, awkward_dir):
    n_records = Tables(spark, awkward_dir).golden().count()
    assert all(
        row["predicted_category"]
        for row in to_dicts(learned.learn_category(spark, awkward_dir))
    )
    weights = [
        row["predicted_g"]
        for row in to_dicts(learned.learn_gross_weight(spark, awkward_dir))
    ]
    assert weights and all(isfinite(grams) and grams > 0 for grams in weights)
    assert learned.learn_record_anomalies(spark, awkward_dir).count() == n_records
    products_df = learned.learn_entity_resolution(spark, awkward_dir)
    assert products_df.agg(F.sum("n_records")).first()[0] == n_records
