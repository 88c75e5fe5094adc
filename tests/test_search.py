"""Compare pruned search with brute force, with thresholds low enough to hit every optimisation."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, pmod, xxhash64

from retailrec.operators import affinity, collaborative
from retailrec.operators.graph import connected_components
from retailrec.operators.search.cells import EXCLUSION_MARKER
from retailrec.operators.search.index import Index
from retailrec.queries.features_sql import neighbours
from retailrec.sources import schemas
from tests.support import make_dataframe, collect_sorted_rows

TUNING_CONFIGS = {
    "few crowded keys": {"crowd_size": 45},
    "nearly all crowded, queries divided": {"crowd_size": 3, "query_size": 500},
    "many wide items": {"crowd_size": 20, "profile_length": 2, "query_size": 2_000},
}
parametrize_tuning = pytest.mark.parametrize(
    "tuning", TUNING_CONFIGS.values(), ids=TUNING_CONFIGS
)


@pytest.fixture(scope="module")
def baskets():
    """Generate purchase counts with three best sellers, two high-volume customers and many ties."""
    rng = random.Random(3)
    articles = [f"a{n:03}" for n in range(150)]
    weights = [70, 30, 20] + [1] * 147
    sizes = [900, 300] + [rng.choice([2, 2, 3, 5, 9]) for _ in range(1_200)]
    return {
        f"c{n:04}": Counter(rng.choices(articles, weights, k=k))
        for n, k in enumerate(sizes)
    }


@pytest.fixture(scope="module")
def counts(spark, baskets):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    rows = [
        (c, a, units) for c, basket in baskets.items() for a, units in basket.items()
    ]
    return make_dataframe(session, schemas.INTERACTIONS, rows)


@pytest.fixture(scope="module")
def matrix(counts):
    return collaborative.build_customer_matrix(counts)


def brute_force_neighbours(vectors, query_id, k, min_dot=1):
    """Return the top k neighbours as (id, cosine scaled by 1e9, dot product) by exhaustive search."""
    query_vector, matches = vectors[query_id], []
    for candidate_id, vector in vectors.items():
        dot = sum(query_vector[feature] * value for feature, value in vector.items())
        if candidate_id != query_id and dot >= min_dot:
            squared_norm_product = sum(v * v for v in query_vector.values()) * sum(
                v * v for v in vector.values()
            )
            matches.append(
                (
                    candidate_id,
                    math.floor(dot * 1e9 / math.sqrt(squared_norm_product) + 0.5),
                    dot,
                )
            )
    return sorted(matches, key=lambda match: (-match[1], match[0]))[:k]


def buyers_by_article(baskets):
    buyers = defaultdict(Counter)
    for customer, basket in baskets.items():
        for article in basket:
            buyers[article][customer] = 1
    return buyers


@parametrize_tuning
def test_neighbours_match_brute_force(baskets, counts, matrix, tuning):
    expected = [
        (customer, rank, neighbour, scaled_similarity / 1e9)
        for customer in sorted(baskets)[:300]
        for rank, (neighbour, scaled_similarity, _) in enumerate(
            brute_force_neighbours(baskets, customer, 7), 1
        )
    ]
    targets_df = counts.filter("customer_id < 'c0300'")
    assert (
        collect_sorted_rows(collaborative.neighbours(matrix, targets_df, 7, **tuning))
        == expected
    )


@parametrize_tuning
def test_recommendations_match_brute_force_for_each_neighbour_count(
    baskets, counts, matrix, tuning
):
    grid, expected = [3, 60], []
    for customer in sorted(baskets)[:200]:
        nearest_neighbours = brute_force_neighbours(baskets, customer, max(grid))
        for k in grid:
            scores = Counter()
            for neighbour, scaled_similarity, _ in nearest_neighbours[:k]:
                for article in baskets[neighbour].keys() - baskets[customer].keys():
                    scores[article] += scaled_similarity * baskets[neighbour][article]
            top_articles = sorted(
                scores, key=lambda article: (-scores[article], article)
            )[:4]
            expected += [
                (k, customer, n, a, scores[a] / 1e9)
                for n, a in enumerate(top_articles, 1)
            ]
    targets_df = counts.filter("customer_id < 'c0200'")
    result_df = collaborative.recommend_for_grid(matrix, targets_df, grid, 4, **tuning)
    assert collect_sorted_rows(result_df) == sorted(expected)


@parametrize_tuning
def test_similar_articles_match_brute_force(baskets, counts, tuning):
    buyers = buyers_by_article(baskets)
    expected = [
        (article, rank, neighbour, overlap, scaled_similarity / 1e9)
        for article in sorted(buyers)
        for rank, (neighbour, scaled_similarity, overlap) in enumerate(
            brute_force_neighbours(buyers, article, 5, 2), 1
        )
    ]
    result_df = affinity.find_similar_articles(
        affinity.build_article_matrix(counts), 5, **tuning
    )
    assert collect_sorted_rows(result_df) == expected


@parametrize_tuning
def test_families_include_edges_supported_only_by_high_volume_customers(spark, tuning):
    rng = random.Random(5)
    articles = [f"a{n:03}" for n in range(120)]
    sizes = [70, 60, 50, 50] + [3] * 250
    buyers = buyers_by_article(
        {f"c{n}": rng.sample(articles, k) for n, k in enumerate(sizes)}
    )
    families = {article: {article} for article in buyers}
    for a, b in combinations(buyers, 2):
        overlap = len(buyers[a].keys() & buyers[b].keys())
        if overlap >= 3 and 9 * overlap**2 >= len(buyers[a]) * len(buyers[b]):
            merged = families[a] | families[b]
            families.update(dict.fromkeys(merged, merged))
    rows = [(customer, article) for article in buyers for customer in buyers[article]]
    matrix = affinity.build_article_matrix(
        make_dataframe(spark, "customer_id string, article_id string", rows)
    )
    expected = sorted(
        (article, min(family), len(family)) for article, family in families.items()
    )
    assert max(size for *_, size in expected) > 10
    assert (
        collect_sorted_rows(affinity.find_article_families(matrix, **tuning))
        == expected
    )


def test_search_cost_scales_linearly_with_buyers_of_one_best_seller(spark):
    def count_multiplications_per_key(num_customers):
        rng = random.Random(num_customers)
        rows = [(f"c{n}", "staple", rng.randrange(1, 30)) for n in range(num_customers)]
        rows += [
            (f"c{n}", f"a{n // 5}", rng.randrange(1, 30)) for n in range(num_customers)
        ]
        matrix = collaborative.build_customer_matrix(
            make_dataframe(spark, schemas.INTERACTIONS, rows)
        )
        vectors_df = matrix.row_vectors()
        messages_df = Index(vectors_df, 10).messages(vectors_df)
        return [
            size
            for _, size in messages_df.groupBy("key")
            .agg(F.sum(F.size("ids")))
            .collect()
        ]

    small_costs = count_multiplications_per_key(3_000)
    large_costs = count_multiplications_per_key(12_000)
    assert sum(large_costs) < 5 * sum(small_costs)
    assert sum(large_costs) < 12_000**2 / 20
    assert max(large_costs) < 1.5 * max(small_costs)


def test_connected_components_handles_long_chain_hub_and_self_loops(spark):
    chain = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, n) for n in range(200, 260)),
        (7, 7),
    ]
    roots = dict(
        collect_sorted_rows(
            connected_components(
                make_dataframe(spark, "a long, b long", [*edges, (900, 900)])
            )
        )
    )
    hub_roots = dict.fromkeys([*range(201, 260), 500], 200)
    assert roots == {**dict.fromkeys(range(1, 100), 0), **hub_roots}


def test_search_cost_scales_linearly_with_buyers_of_300_popular_articles(spark):
    def count_multiplications(buyers_per_article):
        popular_and_rare = array(col("id") % 300, -1 - floor(col("id") / 3))
        purchases_df = spark.range(300 * buyers_per_article).select(
            col("id").cast("string").alias("customer_id"),
            explode(popular_and_rare).alias("article_id"),
        )
        units = pmod(xxhash64("customer_id", "article_id"), 30) + 1
        matrix = collaborative.build_customer_matrix(
            purchases_df.withColumn("interaction_count", units)
        )
        vectors_df = matrix.row_vectors()
        return (
            Index(vectors_df, 10)
            .messages(vectors_df)
            .agg(F.sum(F.size("ids")))
            .first()[0]
        )

    small_cost = count_multiplications(1_100)
    large_cost = count_multiplications(2_200)
    assert large_cost < 2.2 * small_cost
    assert large_cost < 300 * 2_200**2 / 6


def test_scores_beyond_double_precision_are_summed_exactly(spark):
    schema = "id long, key long, value long, scale double, height long"
    item_rows = [(1, 0, 10**8, 1.0, 3), (2, 0, 10**8, 1.0, 3), (2, 1, 1, 1.0, 1)]
    item_rows += [(3, 0, 10**9, 1.0, 3), (3, 2, 1, 1.0, 1)]
    query_rows = [
        (9, 0, 10**9, 1e18, 3),
        (9, 1, 1, 1e18, 1),
        (9, 2, EXCLUSION_MARKER, 1e18, 1),
    ]
    index = Index(make_dataframe(spark, schema, item_rows), 1, self_search=False)
    result_df = index.search(make_dataframe(spark, schema, query_rows))
    assert collect_sorted_rows(result_df.select("item", "dot")) == [(2, 10**17 + 1)]
