"""Cluster the questions of a Q&A site by language and best answer score using Spark.

This module re-exports the main job and its steps. See the subpackages for the rest of the API.
"""

from threadtiers.clustering.assignment import assign_clusters
from threadtiers.clustering.kmeans import Fit, fit_kmeans, update_centres
from threadtiers.clustering.model import Model, ModelStore
from threadtiers.clustering.points import WeightedPoints
from threadtiers.clustering.seeding import draw_seeds
from threadtiers.clustering.summary import cluster_summary
from threadtiers.jobs.clustering import cluster_dump, cluster_postings
from threadtiers.jobs.loading import LoadedDump, load_dump
from threadtiers.operators.features import feature_vectors
from threadtiers.operators.parsing import parse_postings
from threadtiers.operators.scoring import high_scores, score_threads
from threadtiers.operators.threads import group_threads, question_answer_pairs
from threadtiers.settings import Seeding, Settings, StopRule
from threadtiers.sources.dump import read_postings
from threadtiers.sources.report import write_report
from threadtiers.sources.table import Table
from threadtiers.vocabulary import Vocabulary

__all__ = [
    "Fit",
    "LoadedDump",
    "Model",
    "ModelStore",
    "Seeding",
    "Settings",
    "StopRule",
    "Table",
    "Vocabulary",
    "WeightedPoints",
    "assign_clusters",
    "cluster_dump",
    "cluster_postings",
    "cluster_summary",
    "draw_seeds",
    "feature_vectors",
    "fit_kmeans",
    "group_threads",
    "high_scores",
    "load_dump",
    "parse_postings",
    "question_answer_pairs",
    "read_postings",
    "score_threads",
    "update_centres",
    "write_report",
]
