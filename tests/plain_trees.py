"""Reference implementation of gradient-boosted trees using exact splits, without binning, histograms or Spark."""

from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pytest


def class_probabilities(scores):
    """Apply softmax to one score column per class; a single column is treated as the logit of class 1."""
    exp_scores = np.exp(
        scores if scores.shape[1] > 1 else np.hstack([0 * scores, scores])
    )
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def _gradients_and_hessians(scores, labels, label):
    probability = class_probabilities(scores)[:, label]
    return probability - (labels == label), probability * (1 - probability)


def _leaf_values(matrix, gradients, hessians, node_mask, depth, settings):
    def node_score(mask):
        is_large_enough = (
            hessians[mask].sum() >= settings["minCover"]
            and mask.sum() >= settings["minRows"]
        )
        return (
            gradients[mask].sum() ** 2 / (hessians[mask].sum() + settings["l2"])
            if is_large_enough
            else -np.inf
        )

    left_masks = [
        node_mask & np.where(np.isnan(column), nulls_left, column < threshold)
        for column in matrix.T
        for threshold in np.unique(column[node_mask & ~np.isnan(column)])
        for nulls_left in (True, False)
    ]
    gains = [
        np.float32(
            node_score(left) + node_score(node_mask & ~left) - node_score(node_mask)
        )
        for left in left_masks
    ]
    if depth == settings["maxDepth"] or max(gains) < max(settings["minGain"], 1e-9):
        return (
            node_mask
            * -settings["learningRate"]
            * gradients[node_mask].sum()
            / (hessians[node_mask].sum() + settings["l2"])
        )
    left = left_masks[np.argmax(gains)]
    return sum(
        _leaf_values(matrix, gradients, hessians, mask, depth + 1, settings)
        for mask in (left, node_mask & ~left)
    )


def reference_boosting(matrix, labels, settings):
    """Fit boosted trees and return the training rows' predictions (regression) or class probabilities."""
    is_regression = settings["loss"] == "squared"
    root_mask = np.ones(len(labels), bool)
    classes = range(settings["classes"]) if settings["loss"] == "softmax" else [1]
    scores = np.full(
        (len(labels), len(classes)), labels.mean() if is_regression else 0.0
    )
    for _ in range(settings["rounds"]):
        squared_loss_derivatives = scores[:, 0] - labels, np.ones(len(labels))
        derivatives = [
            (
                squared_loss_derivatives
                if is_regression
                else _gradients_and_hessians(scores, labels, label)
            )
            for label in classes
        ]
        scores = scores + np.transpose(
            [
                _leaf_values(matrix, *grad_hess, root_mask, 0, settings)
                for grad_hess in derivatives
            ]
        )
    return scores[:, 0] if is_regression else class_probabilities(scores)


class TreeAudit(NamedTuple):
    accuracy: float
    features_per_tree: list[set[str]]


def audit_nodes(nodes, columns, labels):
    """Replay a classifier's node table on its training columns, asserting every count, cover, gain and value."""
    classes = sorted({node["label"] for node in nodes})
    scores = np.zeros((len(labels), len(classes)))
    features_per_tree = []

    def verify_subtree(tree, node_id, node_mask, gradients, hessians):
        node = tree.pop(node_id)
        gradient_sum = gradients[node_mask].sum()
        cover = hessians[node_mask].sum()
        expected = (node_mask.sum(), cover, -node["rate"] * gradient_sum / (cover + 1))
        assert (node["row_count"], node["cover"], node["value"]) == pytest.approx(
            expected, abs=1e-8
        )
        assert node_id == 1 or cover >= 1
        if node["feature"] is None:
            assert node["threshold"] is node["nulls_left"] is node["gain"] is None
            return gradient_sum**2 / (cover + 1), node_mask * node["value"]
        values = columns[node["feature"]]
        goes_left = np.where(
            np.isnan(values), node["nulls_left"], values < node["threshold"]
        )
        children = enumerate(
            (node_mask & goes_left, node_mask & ~goes_left), 2 * node_id
        )
        child_scores, leaf_values = zip(
            *(
                verify_subtree(tree, child_id, mask, gradients, hessians)
                for child_id, mask in children
            )
        )
        assert (
            node["gain"]
            == pytest.approx(
                sum(child_scores) - gradient_sum**2 / (cover + 1), abs=1e-8
            )
            and node["gain"] > 0
        )
        return gradient_sum**2 / (cover + 1), sum(leaf_values)

    for _, round_nodes in groupby(
        sorted(nodes, key=itemgetter("round_no", "label")), itemgetter("round_no")
    ):
        previous_scores = scores.copy()
        for label, tree in groupby(round_nodes, itemgetter("label")):
            tree = {node["node"]: node for node in tree}
            features_per_tree.append(
                {node["feature"] for node in tree.values()} - {None}
            )
            root_mask = np.ones(len(labels), bool)
            scores[:, classes.index(label)] += verify_subtree(
                tree,
                1,
                root_mask,
                *_gradients_and_hessians(previous_scores, labels, label)
            )[1]
            assert not tree
    return TreeAudit(
        np.mean(class_probabilities(scores).argmax(axis=1) == labels), features_per_tree
    )
