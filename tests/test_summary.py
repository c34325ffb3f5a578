"""Tests for cluster summaries and report formatting, using a worked example at spread 1."""

from pathlib import Path

import pytest

from tests import brute_force
from tests.support import make_weighted_points, rows
from threadtiers.clustering.silhouette import cluster_silhouette
from threadtiers.clustering.summary import cluster_summary
from threadtiers.plans.bounded import create_local_dataframe
from threadtiers.sources.report import HEADER, format_report_lines, write_report
from threadtiers.vocabulary import Vocabulary

CENTRES = {0: (3, 1000), 1: (1, 10), 2: (5, 300), 3: (14, 9000)}
POINTS = [
    (3, 990),
    (3, 1000),
    (3, 1200),
    (1, 1),
    (1, 4),
    (1, 7),
    (2, 40),
    (6, 300),
    (4, 301),
]


@pytest.fixture(scope="module")
def points(spark):
    return make_weighted_points(spark, POINTS)


def test_summary_is_sorted_by_median_and_omits_empty_clusters(points):
    assert list(
        map(tuple, cluster_summary(points, CENTRES, Vocabulary.of(), 1).collect())
    ) == [
        (1, 1, "Java", 75.0, 4, 5, 40),
        (2, 2, "C#", 50.0, 2, 300, 301),
        (0, 3, "Python", 100.0, 3, 1000, 1200),
    ]


def test_summary_handles_truncated_shares_and_unknown_languages(points):
    summary = cluster_summary(
        points, CENTRES, Vocabulary.of(["A", "B"]), 1, share="truncated"
    )
    expected = [(0, None, 100.0), (1, "B", 0.0), (2, None, 0.0)]
    assert rows(summary, "cluster_id", "dominant_label", "dominant_pct") == expected


def test_report_is_written_to_single_file_in_position_order(points, tmp_path):
    summary = cluster_summary(points, CENTRES, Vocabulary.of(), 1).repartition(3)
    (folder,) = write_report(summary, str(tmp_path)).folders()
    (report_file,) = Path(folder).glob("*.txt")
    assert report_file.read_text().splitlines() == [
        *HEADER,
        "        40            5  Java              (75.0 %)            4",
        "       301          300  C#                (50.0 %)            2",
        "      1200         1000  Python            (100.0%)            3",
    ]


def test_report_lines_round_half_up_and_do_not_truncate(spark):
    summary = create_local_dataframe(
        spark,
        [
            (
                0,
                1,
                "a label of over seventeen",
                100 * 247 / 2000,
                123456789,
                -5,
                12345678901,
            )
        ],
        "cluster_id bigint, position int, dominant_label string, dominant_pct double, "
        "size bigint, median_score bigint, max_score bigint",
    )
    expected_line = (
        "12345678901           -5  a label of over seventeen (12.4 %)      123456789"
    )
    assert rows(format_report_lines(summary)) == [(1, 0, expected_line)]


def test_silhouettes_match_brute_force_pairwise_calculation(points):
    centres = {**CENTRES, 4: (3, 1200)}
    clusters = brute_force.clusters(POINTS, centres)

    def compute_silhouette(point, cluster_id):
        distance_sums = {
            i: sum(brute_force.squared_distance(point, p) for p in c)
            for i, c in clusters.items()
        }
        if len(clusters[cluster_id]) == 1:
            return 0
        intra_distance = distance_sums.pop(cluster_id) / (len(clusters[cluster_id]) - 1)
        inter_distance = min(
            total / len(clusters[i]) for i, total in distance_sums.items()
        )
        return (inter_distance - intra_distance) / max(intra_distance, inter_distance)

    expected = {
        i: sum(compute_silhouette(p, i) for p in cluster) / len(cluster)
        for i, cluster in clusters.items()
    }
    actual = rows(cluster_silhouette(points, centres), "cluster_id", "silhouette")
    assert dict(actual) == pytest.approx(expected)
    assert rows(cluster_silhouette(points, {0: (0, 0)}), "silhouette") == [(0.0,)]
