"""Test name matching against a brute-force pairwise comparison, and evaluate the match model on held-out pairs."""

import json
from itertools import combinations
from random import Random

from entiloom.feeds.tables import NAME_REVIEWS
from entiloom.queries import identities
from entiloom.reports.identities import union_records
from entiloom.reports.match_model import (
    MatchModel,
    build_candidate_pairs,
    suggest_merges,
    get_reviewed_pairs,
)
from entiloom.store.tables import ENTITIES, STAGING
from tests.support import model
from tests.support.compare import assert_rows_equal, collect_dicts
from tests.support.fixtures import get_sample_dir


def load_entities_with_trigrams(folder):
    return [
        (row, model.extract_trigrams(row["canonical_name"]))
        for row in model.table(folder, "entities")
    ]


def test_similar_name_lookup(spark, folder):
    query_trigrams = model.extract_trigrams("walkin acount")
    scored = sorted(
        (
            -model.jaccard_similarity(query_trigrams, model.extract_trigrams(name)),
            subtype,
            name,
            len(rows),
        )
        for (subtype, name), rows in model.group_rows(
            model.read_pending_rows(folder), model.identity
        ).items()
    )
    expected = [
        (rank, subtype, name, -neg_score, row_count)
        for rank, (neg_score, subtype, name, row_count) in enumerate(scored[:20], 1)
        if -neg_score >= 0.3
    ]
    assert_rows_equal(identities.similar_name_lookup(spark, folder), expected)


def test_similar_name_matches(spark, folder):
    entities = load_entities_with_trigrams(folder)
    expected = []
    for subtype, name in set(
        map(model.identity, model.read_pending_rows(folder))
    ) - set(model.read_entities_by_key(folder)):
        name_trigrams = model.extract_trigrams(name)
        matches = sorted(
            (-score, entity["object_id"], entity["canonical_name"])
            for entity, trigrams in entities
            if entity["subtype"] == subtype
            and (score := model.jaccard_similarity(name_trigrams, trigrams)) >= 0.7
        )
        if matches:
            expected.append(
                (subtype, name, *matches[0][1:], -matches[0][0], len(matches))
            )
    assert_rows_equal(identities.similar_name_matches(spark, folder), expected)


def test_near_duplicate_entities(spark, folder):
    expected = [
        (a["object_id"], b["object_id"], a["subtype"], score)
        for (a, a_trigrams), (b, b_trigrams) in combinations(
            load_entities_with_trigrams(folder), 2
        )
        if a["subtype"] == b["subtype"]
        and (score := model.jaccard_similarity(a_trigrams, b_trigrams)) >= 0.7
    ]
    assert_rows_equal(identities.near_duplicate_entities(spark, folder), expected)


def test_identity_clusters(spark, folder):
    rows = model.table(folder, "staging_rows") + model.table(folder, "entities")
    rows, store = [
        row for row in rows if all(row[name] for name in model.REQUIRED_FIELDS)
    ], model.read_entities_by_key(folder)
    rows_by_key = model.group_rows(
        rows, lambda row: (row["subtype"], row["source"], row["source_ref"])
    )
    clusters = model.find_connected_components(
        map(model.identity, group) for group in rows_by_key.values()
    )
    expected = [
        (
            *identity,
            min(cluster)[1],
            len(cluster),
            sum(member in store for member in cluster),
        )
        for identity, cluster in clusters.items()
    ]
    assert_rows_equal(identities.identity_clusters(spark, folder), expected)


def test_salting_hot_keys_preserves_results(spark, awkward_folder, eager_splitting):
    test_similar_name_matches(spark, awkward_folder)
    test_near_duplicate_entities(spark, awkward_folder)
    test_identity_clusters(spark, awkward_folder)


def test_suggestions_are_ranked_by_probability(spark, folder):
    suggestions = collect_dicts(identities.identity_match_model(spark, folder))
    for ranked in model.group_rows(suggestions, lambda row: row["subtype"]).values():
        ranked.sort(key=lambda row: row["suggestion_no"])
        probabilities = [row["match_probability"] for row in ranked]
        assert [row["suggestion_no"] for row in ranked] == list(
            range(1, len(ranked) + 1)
        )
        assert probabilities == sorted(probabilities, reverse=True)
        assert len(
            {
                (row["name_a"], row["name_b"])
                for row in ranked
                if row["name_a"] < row["name_b"]
            }
        ) == len(ranked)


def test_model_distinguishes_name_variants_from_similarly_named_entities(spark):
    rng, records = Random(5), []

    def add_record(source, key, name, phone):
        context = json.dumps(
            {"attributes": {"key": key, "phone": phone, "town": f"town {phone % 3}"}}
        )
        records.append(("customer", source, key, name, context, False, False))

    # Synthetic companies: each has a name variant with the same key, or a similarly named entity with a different key.
    for company_id in range(400):
        name = " ".join(
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(2)
        )
        add_record("books", f"k{company_id}", name, company_id)
        if company_id == 0:
            add_record("crm", "elsewhere", f"{name} Co", company_id)
        elif company_id % 2:
            add_record("books", f"k{company_id}", f"{name} Co", company_id)
        else:
            add_record("books", f"other{company_id}", f"{name} Co", company_id + 1_000)
    columns = (
        "subtype source source_ref canonical_name context is_pending is_stored".split()
    )
    records = spark.createDataFrame(records, columns)

    pairs_df = build_candidate_pairs(records)
    assert pairs_df.filter("is_held_out").count() > 50
    assert MatchModel().held_out_accuracy(pairs_df) < 0.8
    assert MatchModel.fit(pairs_df).held_out_accuracy(pairs_df) > 0.95
    cross_key_matches = collect_dicts(
        suggest_merges(records).filter("NOT shares_key AND match_probability > 0.5")
    )
    assert [row["field_agreement"] for row in cross_key_matches] == [1.0]


def test_candidate_pairs_use_all_keys_and_documents_per_name(spark):
    def make_record(key, name, phone, is_stored=False):
        return (
            "customer",
            "books",
            key,
            name,
            json.dumps({"attributes": {"phone": phone}}),
            False,
            is_stored,
        )

    # Three synthetic names share one key; two of them also have stored records with different keys and phone numbers.
    shared_key_rows = [
        make_record("k", name, "1")
        for name in ("Aardvark", "Brisk Orchard", "Brisk Orchards")
    ]
    stored_rows = [
        make_record("x", "Brisk Orchard", "2", True),
        make_record("y", "Brisk Orchards", "3", True),
    ]
    hot_key_rows = [make_record("hot", f"{n:b} {n * 7919}", "4") for n in range(300)]
    columns = (
        "subtype source source_ref canonical_name context is_pending is_stored".split()
    )
    pairs = collect_dicts(
        build_candidate_pairs(
            spark.createDataFrame(
                shared_key_rows + stored_rows + hot_key_rows, columns
            ),
            unrelated_pairs=0,
        )
    )

    (similar_pair,) = (pair for pair in pairs if pair["name_a"] == "Brisk Orchard")
    assert (
        similar_pair["shares_key"],
        similar_pair["label"],
        similar_pair["field_agreement"],
    ) == (True, 1.0, 1.0)
    assert similar_pair["value_overlap"] == 1 / 3
    components = model.find_connected_components(
        (pair["name_a"], pair["name_b"]) for pair in pairs
    )
    assert (
        sorted({len(names) for names in components.values()}) == [3, 300]
        and len(pairs) < 900
    )


def test_documents_with_disjoint_fields_do_not_penalize_match(spark):
    # Synthetic variants of one name: the second shares no fields with the first; the third conflicts with the first.
    documents = {
        "Brisk Orchard": {"phone": "1"},
        "Brisk Orchard.": {"email": "x"},
        "Brisk Orchards": {"phone": "2"},
    }
    rows = [
        ("customer", name, "k", name, json.dumps(fields), False, False)
        for name, fields in documents.items()
    ]
    columns = (
        "subtype source source_ref canonical_name context is_pending is_stored".split()
    )
    pairs_df = build_candidate_pairs(
        spark.createDataFrame(rows, columns), unrelated_pairs=0
    )
    document_model = MatchModel(
        weights=(0, 0, 4, 4), intercept=-4, neutral=(0, 0, 0.5, 0.5)
    )
    predictions_df = pairs_df.select(
        "name_b",
        "value_overlap",
        "field_agreement",
        document_model.probability() >= 0.5,
    )
    assert_rows_equal(
        predictions_df,
        [("Brisk Orchard.", None, None, True), ("Brisk Orchards", 0.0, 0.0, False)],
    )


def test_training_on_reviews_improves_accuracy_on_human_labels(spark):
    folder = get_sample_dir("sf0.1")
    records_df = union_records(
        STAGING.load(spark, folder), ENTITIES.load(spark, folder)
    )
    key_labelled_df = build_candidate_pairs(records_df)
    reviewed_df = get_reviewed_pairs(NAME_REVIEWS.load(spark, folder), records_df)
    baseline_model = MatchModel.fit(key_labelled_df)
    augmented_model = MatchModel.fit(
        key_labelled_df.drop("looks_alike").unionByName(reviewed_df)
    )
    assert baseline_model.held_out_accuracy(key_labelled_df) > 0.9
    assert (
        augmented_model.held_out_accuracy(reviewed_df)
        > baseline_model.held_out_accuracy(reviewed_df) + 0.05
    )
