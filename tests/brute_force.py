"""Brute-force reference implementations used to verify the distributed ML algorithms and metrics."""

import numpy as np


def pairwise_distances(points, centroids):
    return np.linalg.norm(points[:, None] - centroids, axis=2)


def run_lloyd_kmeans(points, centroids):
    """Run Lloyd's algorithm and return the final centroids, last cluster assignments and iteration count."""
    for iteration in range(1, 501):
        labels = pairwise_distances(points, centroids).argmin(axis=1)
        new_centroids = np.array(
            [
                points[labels == k].mean(axis=0) if k in labels else centroid
                for k, centroid in enumerate(centroids)
            ]
        )
        converged, centroids = (
            (new_centroids - centroids) ** 2
        ).sum() <= 1e-4, new_centroids
        if converged:
            break
    return centroids, labels, iteration


def within_cluster_sum_of_squares(points, labels):
    return sum(
        ((points[labels == k] - points[labels == k].mean(axis=0)) ** 2).sum()
        for k in np.unique(labels)
    )


def lowest_inertia(points, k, n_init):
    rng = np.random.default_rng(k)
    return min(
        within_cluster_sum_of_squares(
            points, run_lloyd_kmeans(points, rng.choice(points, k, replace=False))[1]
        )
        for _ in range(n_init)
    )


def silhouette(points, labels):
    scores = []
    for point, label in zip(points, labels, strict=True):
        distances = np.linalg.norm(points - point, axis=1)
        n_peers = (labels == label).sum() - 1
        intra_dist = distances[labels == label].sum() / max(n_peers, 1)
        inter_dist = min(
            distances[labels == k].mean() for k in np.unique(labels) if k != label
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if n_peers and max(intra_dist, inter_dist)
            else 0.0
        )
    return np.mean(scores)


def newton_probabilities(labels, weights, n_rounds, params):
    """Return the gradient boosting class probabilities for rows that share a leaf in every tree."""
    margins = np.zeros(3)
    for _ in range(n_rounds):
        probabilities = np.exp(margins) / np.exp(margins).sum()
        hessians = (
            weights.sum() * params.curvature_scale * probabilities * (1 - probabilities)
        )
        margins += (
            params.learning_rate
            * (weights @ (np.eye(3)[labels] - probabilities))
            / (hessians + params.ridge)
        )
    return np.exp(margins) / np.exp(margins).sum()


def greedy_tree_updates(features, residuals, hessians, params):
    """Return each row's margin update from a tree grown leaf-wise, always taking the highest-gain split."""

    def leaf_score(mask):
        if (
            mask.sum() < params.min_leaf_rows
            or hessians[mask].sum() < params.min_leaf_curvature
        ):
            return -np.inf
        return residuals[mask].sum() ** 2 / (hessians[mask].sum() + params.ridge)

    node_ids = np.ones(len(features), int)
    split_masks = [
        column > threshold for column in features.T for threshold in np.unique(column)
    ]
    for _ in range(params.max_leaves - 1):
        candidates = [
            (node_ids == leaf, right)
            for leaf in np.unique(node_ids)
            if leaf < 2**params.max_depth
            for right in split_masks
        ]
        gains = [
            leaf_score(mask & right) + leaf_score(mask & ~right) - leaf_score(mask)
            for mask, right in candidates
        ]
        if max(gains, default=0) > 0:
            mask, right = candidates[np.argmax(gains)]
            node_ids[mask] = 2 * node_ids[mask] + right[mask]
    return (
        params.learning_rate
        * np.bincount(node_ids, residuals)[node_ids]
        / (np.bincount(node_ids, hessians)[node_ids] + params.ridge)
    )


def roc_auc(is_positive, scores):
    positives = scores[is_positive][:, None]
    negatives = scores[~is_positive]
    return (positives > negatives).mean() + (positives == negatives).mean() / 2


def macro_roc_auc(labels, probabilities):
    return np.mean([roc_auc(labels == k, probabilities[:, k]) for k in range(3)])


def macro_f1(labels, predicted):
    true_positives = np.bincount(labels[labels == predicted], minlength=3)
    return np.mean(
        2
        * true_positives
        / (np.bincount(labels, minlength=3) + np.bincount(predicted, minlength=3))
    )
