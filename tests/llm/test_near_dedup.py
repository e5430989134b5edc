"""Near-duplicate groups against a comparison of all pairs."""

from collections import Counter
from functools import partial
from itertools import combinations
from random import Random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from equisift.llm import components, near_dedup, queries
from equisift.llm.components import connected_components
from equisift.llm.minmax import build_shingle_sets, compute_signatures
from equisift.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    bag,
    documents,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import as_if_large, make_df


def generate_near_duplicates():
    """Copies with ever more words changed, a drifting chain, and pairs at and below 80%."""
    random, texts = Random(6), []

    def changed(text, n_changes):
        words = text.split()
        for place in random.sample(range(len(words)), n_changes):
            words[place] = f"new{random.random()}"
        return " ".join(words)

    for _ in range(2):
        original = generate_text(random, 200, 10**6)
        texts += [changed(original, random.randrange(16)) for _ in range(40)] + [
            original.upper()
        ]
    texts += [texts[0]] * 60
    for _ in range(25):
        texts.append(changed(texts[-1], 3))
    run = [f"n{n}" for n in range(60)]
    texts += [
        " ".join(run[:11]),
        " ".join(run[:9]),
        " ".join(run[20:30]),
        " ".join(run[20:28]),
    ]
    texts += [
        " ".join(run[40:54]),
        " ".join(run[40:52]),
        "two words",
        "Two  words",
        "SINGLE",
    ]
    texts += [LONG_TEXT + " and more"]
    return list(zip(random.sample(range(9_000), len(texts)), texts))


ROWS = generate_near_duplicates() + EDGE_CASE_ROWS


def reference_connected_components(n_nodes, links):
    label = list(range(n_nodes))
    for a, b in links:
        low, high = sorted((label[a], label[b]))
        if low != high:
            label = [low if own == high else own for own in label]
    return label


def get_shingles(words, width):
    return {
        tuple(words[at : at + width])
        for at in range(max(len(words) - width, 0) + 1)
        if words
    }


def brute_force_clusters(rows, width):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    sets = [get_shingles(split_words(text), width) for _, text in rows]
    links = [
        (a, b)
        for a, b in combinations(
            [n for n, row in enumerate(rows) if row[0] is not None], 2
        )
        if 5 * min(len(sets[a]), len(sets[b])) >= 4 * max(len(sets[a]), len(sets[b]), 1)
        and 9 * len(sets[a] & sets[b]) >= 4 * (len(sets[a]) + len(sets[b]))
    ]
    roots = [
        rows[label][0] for label in reference_connected_components(len(rows), links)
    ]
    return Counter(
        (n, len(own), root, n == root) for (n, _), own, root in zip(rows, sets, roots)
    )


def test_no_link_is_lost_when_groups_are_cut_into_tiles(spark):
    small_blocks = mock.patch.multiple(components, BLOCK_MEMBERS=6, GUESTS=1)
    with as_if_large(spark), small_blocks, mock.patch.object(
        near_dedup, "CROWD_BLOCKS", 99
    ):
        result = bag(
            find_near_duplicates(
                documents(spark, ROWS), SimilarityConfig(2, threshold=0.8)
            )
        )
    assert result == brute_force_clusters(ROWS, 2)


def test_no_link_is_lost_in_a_crowd_that_shares_a_template(spark):
    random = Random(12)
    template = " ".join(f"shared{n}" for n in range(70))
    pages = [
        f"{template} " + " ".join(f"p{page}w{n}" for n in range(31))
        for page in range(150)
    ]
    # Without 20 of its 100 shingles a page is right on the threshold, and without 21 below it.
    texts = pages + [
        page.rsplit(" ", 20 + n % 2)[0] for n, page in enumerate(pages[:30])
    ]
    rows = list(zip(random.sample(range(999), len(texts)), texts))
    regrouping = mock.Mock(wraps=near_dedup._seats_by_rare_shingles)
    with (
        mock.patch.multiple(components, BLOCK_MEMBERS=20, GUESTS=1),
        mock.patch.multiple(
            near_dedup, CROWD_BLOCKS=0, _seats_by_rare_shingles=regrouping
        ),
    ):
        result = bag(
            find_near_duplicates(
                documents(spark, rows), SimilarityConfig(shingle_words=2)
            )
        )
    assert regrouping.called and result == brute_force_clusters(rows, 2)
    assert sum(not kept for *_, kept in result) == 15


def generate_templated_pages(n_pages, n_own_words=15):
    """Pages with 85 word pairs of a template. With 15 of their own, no two are linked."""
    template = " ".join(f"shared{n}" for n in range(86))
    own = ([f"p{page}w{n}" for n in range(n_own_words)] for page in range(n_pages))
    return [" ".join([template, *words]) for words in own]


def collect_rare_shingle_buckets(spark, texts, similarity):
    nodes = make_df(spark, "node long, text string", list(enumerate(texts)))
    return near_dedup._seats_by_rare_shingles(nodes, similarity).collect()


def test_unlinked_pages_that_are_mostly_template_get_no_seat(spark):
    pages = generate_templated_pages(200)
    seats = collect_rare_shingle_buckets(
        spark, [*pages, f"{pages[7]} edited"], SimilarityConfig(shingle_words=2)
    )
    assert {node for _, node in seats} == {7, 200}


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1])
def test_every_linked_pair_shares_a_rare_shingle_seat(spark, threshold):
    random = Random(3)
    similarity = SimilarityConfig(shingle_words=1, threshold=threshold)
    sets = [
        set(random.sample("abcdefghijklm", random.randint(1, 12))) for _ in range(250)
    ]
    seats = [set() for _ in sets]
    for group, node in collect_rare_shingle_buckets(
        spark, [" ".join(sorted(own)) for own in sets], similarity
    ):
        seats[node].add(group)
    links = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if len(sets[a] & sets[b]) >= similarity.threshold * len(sets[a] | sets[b])
    ]
    assert links and all(seats[a] & seats[b] for a, b in links)


def test_the_parts_of_a_crowd_hold_only_its_own_members(spark):
    texts = make_df(
        spark, "node long, text string", [(node, "a b c d e f") for node in range(5)]
    )
    crowds = make_df(spark, "group long, node long", [(1, 0), (1, 1), (2, 2), (2, 3)])
    parts = (
        near_dedup._split_hot_buckets(crowds, texts, SimilarityConfig())
        .toPandas()
        .groupby("group")
    )
    assert sorted(sorted(part.node) for _, part in parts) == [[0, 1], [2, 3]]


def test_a_crowd_changes_nothing_for_other_groups(spark):
    def equal_contents(contents):
        values = np.array(contents.to_pylist())
        return lambda one, others: values[others] == values[one]

    crowd = [(1, node, f"alone {node}") for node in range(200)]
    pairs = [(2, node, f"pair {node // 2}") for node in range(200, 240)]
    members = make_df(spark, "group long, node long, content string", crowd + pairs)
    with mock.patch.multiple(components, BLOCK_MEMBERS=10, GUESTS=1):
        found, crowds = components.components_within_groups(members, equal_contents, 8)
    assert bag(crowds) == Counter((group, node) for group, node, _ in crowd)
    assert dict(found.collect()) == {node: node - node % 2 for _, node, _ in pairs}


def test_pages_linked_only_through_their_bare_template_are_settled_in_one_pass(spark):
    texts = generate_templated_pages(300) + generate_templated_pages(1, 0)
    similarity = SimilarityConfig(shingle_words=2)
    rows = [(1, node, text) for node, text in enumerate(texts)]
    members = make_df(spark, "group long, node long, content string", rows)
    tester = partial(
        near_dedup._make_jaccard_predicate, similarity, similarity.least_agreement()
    )
    with mock.patch.multiple(components, BLOCK_MEMBERS=20, GUESTS=0):
        found, crowds = components.components_within_groups(members, tester, 0)
    assert bag(found, "component") == {(0,): 301} and crowds.isEmpty()


def test_one_whole_row_of_each_group_stays(spark):
    docs = documents(spark, ROWS)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    expected = Counter(
        (doc_id, "mine")
        for doc_id, _, _, stays in brute_force_clusters(ROWS, 5)
        if stays
    )
    assert bag(kept, "doc_id", "node") == expected


def test_no_rows_give_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_the_query_finds_the_groups_of_the_sample(spark, sample_dir):
    expected = brute_force_clusters(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), 2
    )
    assert bag(queries.near_copies(spark, sample_dir)) == expected


def test_a_large_group_is_settled_in_linear_work_despite_an_outlier(spark):
    def equal_contents(contents):
        values = np.array(contents.to_pylist())
        return lambda one, others: values[others] == values[one]

    members = spark.range(6_000).selectExpr(
        "1 AS group", "id AS node", "string(id > 0) AS content"
    )
    seating = mock.patch.object(
        components, "_spanning_links", wraps=components._spanning_links
    )
    with mock.patch.object(components, "BLOCK_MEMBERS", 200), seating as spanning_links:
        found, _ = components.components_within_groups(members, equal_contents)
    assert bag(found, "component") == {(1,): 5_999}
    assert (
        sum(call.args[0].count() for call in spanning_links.call_args_list)
        < 2.2 * 6_000
    )


def test_graphs_too_large_for_a_task_are_contracted(spark):
    order = Random(7).sample(range(120), 120)
    links = [*zip(order[:59], order[1:60]), *((order[60], n) for n in order[61:110])]
    links += list(zip(order[110::2], order[111::2]))
    with mock.patch.object(components, "LINKS_PER_TASK", 50):
        found = connected_components(make_df(spark, "x long, y long", links))
    assert dict(found.collect()) == dict(
        enumerate(reference_connected_components(120, links))
    )


def test_small_graphs_are_labelled_by_partition_and_merged(spark):
    order = Random(8).sample(range(300), 300)
    links = [*zip(order[:199], order[1:200]), *((order[200], n) for n in order[201:])]
    label_nodes = components._label_nodes
    tasks = spark.sparkContext.accumulator(0)

    def counted(*arguments):
        tasks.add(1)
        return label_nodes(*arguments)

    with mock.patch.object(components, "_label_nodes", counted):
        found = connected_components(
            make_df(spark, "x long, y long", links * 2).repartition(4)
        )
    assert sorted(found.collect()) == list(
        enumerate(reference_connected_components(300, links))
    )
    assert tasks.value > 1


def test_minima_and_maxima_estimate_similarity_without_bias():
    pairs = [[f"p{pair}w{n}" for n in range(10)] for pair in range(1_500)]
    texts = [" ".join(part) for words in pairs for part in (words[:9], words[1:])]
    rows = compute_signatures(build_shingle_sets(pa.array(texts), 1), 144)
    agree = rows[::2] == rows[1::2]
    assert agree[:, ::2].mean() == pytest.approx(0.8, abs=0.004)
    assert agree[:, 1::2].mean() == pytest.approx(0.8, abs=0.004)
    assert agree.mean(axis=1).var() < 0.8 * 0.2 / 288
    assert agree.sum(axis=1).min() >= SimilarityConfig().least_agreement()
