"""Tests for the quality classifier on held-out labels and for site priors on synthetic sites."""

from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, expr, lit

from equisift.llm import queries
from equisift.llm.classifier import MARKER_SLOTS, train_classifier
from equisift.llm.quality import SiteColumns, drop_low_quality, compute_quality_scores
from tests.llm.corpora import EDGE_CASE_ROWS, bag, documents, generate_text
from tests.support import as_if_large, collect_by_key, get_data_folder, make_df


def make_stub_classifier():
    """Return a stub classifier that parses each text as its log odds."""

    class StubClassifier:
        def log_odds(self, texts):
            return np.array(texts.to_pylist(), float)

    return StubClassifier()


def compute_site_scores(spark, sites, borderline_urls):
    """Score synthetic documents and return the rows keyed by doc_id.

    Each site is a (url, document count, fraction of good documents) tuple. Each borderline URL
    adds one document with log odds of zero; these documents take the first ids, starting at 0.
    """
    rng = Random(9)
    rows = [("0.0", url) for url in borderline_urls]
    rows += [
        ("6" if rng.random() < p else "-6", url)
        for url, n, p in sites
        for _ in range(n)
    ]
    docs = documents(spark, [(n, *row) for n, row in enumerate(rows)], ", url string")
    return collect_by_key(
        compute_quality_scores(
            docs, make_stub_classifier(), SiteColumns.of_url(col("url"))
        ),
        "doc_id",
    )


def test_classifies_held_out_documents_correctly(spark):
    docs, labels = (
        queries.table(spark, get_data_folder("sf0.1"), t)
        for t in ("documents", "labels")
    )
    classifier = queries.train_default_classifier(docs, labels.where("doc_id % 3 != 0"))
    scores = compute_quality_scores(docs, classifier, queries.document_site_columns())
    held_out = scores.select("doc_id", "kept").join(
        labels.where("doc_id % 3 = 0"), "doc_id"
    )
    category = expr(
        "CASE WHEN quality = 0 THEN 'junk' WHEN toxic = 1 THEN 'toxic' ELSE 'clean' END"
    )
    pass_rates = dict(
        held_out.groupBy(category).agg(avg(col("kept").cast("int"))).collect()
    )
    assert (
        pass_rates["clean"] > 0.99
        and pass_rates["junk"] < 0.05
        and pass_rates["toxic"] < 0.05
    )


def test_learns_rare_toxic_marker_alongside_common_one(spark):
    rng = Random(4)

    def make_text(insult):
        return f"{generate_text(rng, 40)} {insult} {generate_text(rng, 40)} {insult}"

    # Both insults are made up for this test.
    insults = [""] * 300 + ["grumph"] * 150 + ["zwilch"] * 4
    docs = documents(spark, enumerate(map(make_text, insults)))
    labels = make_df(
        spark, "doc_id long, is_good boolean", enumerate(not word for word in insults)
    )
    test_words = ["", "grumph", "zwilch"] * 50
    log_odds = train_classifier(docs, labels).log_odds(
        pa.array(map(make_text, test_words))
    )
    assert list(log_odds > 0) == [not word for word in test_words]


def test_detects_all_markers_when_they_outnumber_weight_slots(spark):
    rng = Random(5)

    def make_text(insult):
        word = insult or "".join(rng.choices("cfghjpqwxz", k=8))
        return f"{generate_text(rng, 20)} {word} {generate_text(rng, 20)} {word}"

    # The insults are made up for this test. Good texts repeat a similar-looking harmless word.
    insults = ["".join(rng.choices("cfghjpqwxz", k=8)) for _ in range(3 * MARKER_SLOTS)]
    train_words = insults * 8 + [""] * 12_000
    docs = documents(spark, enumerate(map(make_text, train_words)))
    labels = make_df(
        spark,
        "doc_id long, is_good boolean",
        enumerate(not word for word in train_words),
    )
    model = train_classifier(docs, labels)
    assert (model.log_odds(pa.array(map(make_text, insults))) > 0).sum() == 0
    assert (model.log_odds(pa.array(map(make_text, [""] * 500))) > 0).mean() > 0.95


def test_site_priors_decide_borderline_documents_and_shrink_for_sparse_sites(spark):
    hosts = {"good": 0.9, "fine": 0.8, "poor": 0.2, "spam": 0.1}
    sites = [
        (f"http://{h}.test/{p}/", 60, good_rate)
        for h, good_rate in hosts.items()
        for p in "abcd"
    ]
    sites += [("http://www.good.test/ads/", 300, 0.05), ("http://tiny.test/a/", 1, 0.0)]
    borderline_urls = [
        f"http://{site}/x" for site in ("good.test/a", "good.test/ads", "good.test/new")
    ]
    borderline_urls += ["http://spam.test/new/x", "http://tiny.test/a/x", None]
    with as_if_large(spark):
        scores = compute_site_scores(spark, sites, borderline_urls)
    good, bad_path, new_on_good, new_on_spam, tiny, null_url = (
        scores[n].quality for n in range(6)
    )
    assert good > 0.8 and new_on_good > 0.6 and bad_path < 0.15 and new_on_spam < 0.35
    assert bad_path < tiny < 0.5 and null_url == pytest.approx(0.5)
    assert all(
        row.kept == (row.text_quality > 0.5) for n, row in scores.items() if n >= 6
    )


def test_priors_and_posteriors_match_reference_nested_anova(spark):
    rng, rows = Random(11), []
    for host in range(12):
        host_level = rng.gauss(0.5, 1.5)
        for path in range(rng.randint(1, 4)):
            path_level = rng.gauss(host_level, 1)
            rows += [
                (host, path, rng.gauss(path_level, 1))
                for _ in range(rng.randint(1, 15))
            ]
    docs = pd.DataFrame(rows, columns=["host", "path", "evidence"])
    probs = 1 / (1 + np.exp(-docs.evidence))
    n = len(docs)
    hosts = probs.groupby(docs.host)
    paths = probs.groupby([docs.host, docs.path])
    host_mean = hosts.transform("mean")
    path_mean = paths.transform("mean")
    mean = probs.mean()
    nesting_coef = (paths.transform("size") / hosts.transform("size")).sum()
    within_var = ((probs - path_mean) ** 2).sum() / (n - len(paths))
    path_var = (
        ((path_mean - host_mean) ** 2).sum() - (len(paths) - 12) * within_var
    ) / (n - nesting_coef)
    host_var = ((host_mean - mean) ** 2).sum() - 11 * within_var
    host_var -= (nesting_coef - paths.transform("size").mean()) * path_var
    host_var /= n - hosts.transform("size").mean()
    host_strength = max(within_var / host_var, 1)
    path_strength = max(within_var / path_var, 1)

    stub_docs = [(doc_id, repr(row[2]), *row[:2]) for doc_id, row in enumerate(rows)]
    stub_docs = documents(spark, stub_docs, ", h long, p long")
    site = SiteColumns(col("h"), col("p"))
    scores = collect_by_key(
        compute_quality_scores(stub_docs, make_stub_classifier(), site), "doc_id"
    )
    for doc_id, (host, path, log_odds) in enumerate(rows):
        siblings = [values for (h, p), values in paths if h == host and p != path]
        weights = [
            host_strength,
            *(1 / (1 / len(group) + 1 / path_strength) for group in siblings),
        ]
        host_prior = np.average(
            [mean, *(group.mean() for group in siblings)], weights=weights
        )
        others = paths.get_group((host, path)).drop(doc_id)
        prior = (others.sum() + path_strength * host_prior) / (
            len(others) + path_strength
        )
        odds = np.exp(log_odds) * prior / (1 - prior) * (1 - mean) / mean
        actual = (
            scores[doc_id].host_prior,
            scores[doc_id].path_prior,
            scores[doc_id].quality,
        )
        assert actual == pytest.approx((host_prior, prior, odds / (1 + odds)), abs=1e-9)


def test_page_quality_query_scores_every_page(spark, sample_dir):
    scores = collect_by_key(queries.page_quality(spark, sample_dir), "page_id")
    assert len(scores) == queries.table(spark, sample_dir, "pages").count()
    assert all(0 <= row.quality <= 1 for row in scores.values())
    assert {row.kept for row in scores.values()} == {True, False}


def test_sampling_noise_between_sites_has_little_effect(spark):
    sites = [
        (f"http://h{host}.test/{path}/", 8, 0.5) for host in range(100) for path in "ab"
    ]
    scores = compute_site_scores(spark, sites, [url for url, *_ in sites[:20]])
    assert all(abs(scores[n].quality - 0.5) < 0.1 for n in range(20))


@pytest.mark.parametrize(
    "labels", [[], [(9004, True), (9001, False), (None, False), (9005, None)]]
)
def test_drops_only_texts_without_words_when_a_class_has_no_examples(spark, labels):
    docs = documents(spark, EDGE_CASE_ROWS)
    classifier = train_classifier(
        docs, make_df(spark, "doc_id long, is_good boolean", labels)
    )
    filtered_df = drop_low_quality(docs, classifier, SiteColumns(lit(None), col("key")))
    assert filtered_df.columns == docs.columns
    assert bag(filtered_df, "doc_id", "text") == bag(
        documents(spark, EDGE_CASE_ROWS[3:]), "doc_id", "text"
    )


def test_trains_on_and_scores_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    site = SiteColumns(lit("host"), lit(None))
    labels = [(doc_id, doc_id not in (9006, 9007)) for doc_id, _ in EDGE_CASE_ROWS]
    classifier = train_classifier(
        docs, make_df(spark, "doc_id long, is_good boolean", labels)
    )
    scores = compute_quality_scores(docs, classifier, site).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= row.quality <= 1 for row in scores
    )
    assert {row.doc_id for row in scores if not row.kept} == {
        9001,
        9002,
        9003,
        9006,
        9007,
    }
    assert compute_quality_scores(documents(spark, []), classifier, site).count() == 0
