"""Single-machine reference implementations used to verify the Spark models and splits."""

from __future__ import annotations

import hashlib
import re
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex

from inkgrade.sources.schemas import ARCHIVE_FEATURES, SCORES


def split_hashes(ids, seed: int) -> np.ndarray:
    return np.array(
        [int(hashlib.md5(f"{seed}:{i}".encode()).hexdigest()[:8], 16) for i in ids]
    )


def zero_filled(pdf: pd.DataFrame) -> np.ndarray:
    return np.nan_to_num(pdf.to_numpy(float), posinf=0, neginf=0)


@dataclass
class TrainTestSplit:
    """Training and held-out matrices for the essays in a table that have all scores."""

    ids: np.ndarray
    x: np.ndarray
    y: np.ndarray
    held_ids: np.ndarray
    held_x: np.ndarray
    held_y: np.ndarray

    @classmethod
    def of(cls, pdf: pd.DataFrame, inputs, seed: int) -> TrainTestSplit:
        pdf = pdf.drop_duplicates("text_id")
        pdf = pdf[np.isfinite(pdf[list(SCORES)]).all(axis=1)]
        x = (
            np.stack(pdf[inputs])
            if isinstance(inputs, str)
            else zero_filled(pdf[list(inputs)])
        )
        arrays = pdf.text_id.to_numpy(), x, pdf[list(SCORES)].to_numpy()
        is_held_out = split_hashes(pdf.text_id, seed) % 10 < 2
        return cls(
            *(array[~is_held_out] for array in arrays),
            *(array[is_held_out] for array in arrays),
        )

    @classmethod
    def of_archive(
        cls, data_dir: str, seed: int, features=ARCHIVE_FEATURES
    ) -> TrainTestSplit:
        return cls.of(
            pd.read_parquet(f"{data_dir}/feature_archive.parquet"), features, seed
        )

    def scale(self, x: np.ndarray) -> np.ndarray:
        return (x - self.x.mean(axis=0)) / np.where(
            np.ptp(self.x, 0), self.x.std(axis=0), np.inf
        )

    def standardised(self) -> TrainTestSplit:
        held_out = self.held_ids, self.scale(self.held_x), self.held_y
        return TrainTestSplit(self.ids, self.scale(self.x), self.y, *held_out)

    @property
    def baseline(self) -> float:
        """The held-out MCRMSE of always predicting the training means."""
        return rmse(self.y.mean(axis=0), self.held_y).mean()

    def linear_error(self, columns, penalty: float = 0.0) -> float:
        x = self.x[:, columns]
        held_x = self.held_x[:, columns]
        return linear_error(x, self.y, held_x, self.held_y, penalty)


def rmse(predicted: np.ndarray, actual: np.ndarray) -> np.ndarray:
    return np.sqrt(((predicted - actual) ** 2).mean(axis=0))


def ridge(
    x: np.ndarray, y: np.ndarray, penalty: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return ridge intercepts and weights, solved by SVD directly on the design matrix."""
    augmented_x = np.vstack([x - x.mean(axis=0), np.sqrt(penalty) * np.eye(x.shape[1])])
    augmented_y = np.vstack([y - y.mean(axis=0), np.zeros((x.shape[1], y.shape[1]))])
    weights = np.linalg.lstsq(augmented_x, augmented_y, rcond=1e-11)[0]
    return y.mean(axis=0) - x.mean(axis=0) @ weights, weights


def linear_error(x, y, other_x, other_y, penalty: float = 0.0) -> float:
    intercepts, weights = ridge(x, y, penalty)
    return rmse(intercepts + other_x @ weights, other_y).mean()


def lasso_weights(x_centred: np.ndarray, y: np.ndarray, alpha: float) -> np.ndarray:
    """Fit lasso weights for each column of ``y`` by coordinate descent."""
    gram = x_centred.T @ x_centred / len(y)
    xty = x_centred.T @ y / len(y)
    weights = np.zeros_like(xty)
    for j in np.tile(np.flatnonzero(gram.diagonal() > 1e-20), 1000):
        residual_cov = xty[j] - gram[j] @ weights + gram[j, j] * weights[j]
        weights[j] = (
            np.sign(residual_cov)
            * np.maximum(np.abs(residual_cov) - alpha, 0)
            / gram[j, j]
        )
    return weights


def assert_elastic_net_optimal(
    x, y, intercept, weights, alpha: float, l1_ratio: float
) -> float:
    """Assert that the KKT optimality conditions hold and return the objective value."""
    weights = np.asarray(weights)
    residual = y - intercept - x @ weights
    l1, l2 = alpha * l1_ratio, alpha * (1 - l1_ratio)
    neg_gradient = x.T @ residual / len(y) - l2 * weights
    assert abs(residual.mean()) < 1e-9
    np.testing.assert_allclose(
        neg_gradient[weights != 0], l1 * np.sign(weights[weights != 0]), atol=1e-7
    )
    assert (np.abs(neg_gradient[weights == 0]) <= l1 + 1e-7).all()
    return (
        (residual**2).mean() / 2
        + l1 * np.abs(weights).sum()
        + l2 * weights @ weights / 2
    )


def svr_objective(x, y, intercept, weights, c: float, epsilon: float) -> float:
    loss = np.maximum(abs(y - intercept - x @ weights) - epsilon, 0).sum()
    return np.square(weights).sum() / 2 + c * loss


def solve_svr_exact(x: np.ndarray, y: np.ndarray, c: float, epsilon: float):
    """Return the intercept, weights and optimal objective via an interior-point method on the dual."""
    design = np.column_stack([np.ones(len(y)), x])
    sign = np.array([[1.0], [-1.0]])
    is_penalised = np.arange(design.shape[1]) > 0
    alpha = np.full((2, len(y)), c / 2)
    lower_mult = np.ones((2, len(y)))
    upper_mult = np.ones((2, len(y)))
    coef, step = np.zeros(design.shape[1]), 0.0
    while (gap := (alpha * lower_mult + (c - alpha) * upper_mult).mean()) > 1e-9 * c:
        barrier = gap * np.clip(1 - step, 0.1, 0.5)
        gradient = (
            barrier / alpha
            - barrier / (c - alpha)
            + sign * (y - design @ coef)
            - epsilon
        )
        inv_diag = 1 / (lower_mult / alpha + upper_mult / (c - alpha))
        lhs = np.diag(is_penalised) + (design.T * inv_diag.sum(axis=0)) @ design
        rhs = (
            design.T @ (sign * (alpha + gradient * inv_diag)).sum(axis=0)
            - is_penalised * coef
        )
        d_coef = np.linalg.solve(lhs, rhs)
        d_alpha = inv_diag * (gradient - sign * (design @ d_coef))
        d_lower = (barrier - lower_mult * d_alpha) / alpha - lower_mult
        d_upper = (barrier + upper_mult * d_alpha) / (c - alpha) - upper_mult
        max_ratio = np.max(
            [
                -d_alpha / alpha,
                d_alpha / (c - alpha),
                -d_lower / lower_mult,
                -d_upper / upper_mult,
            ]
        )
        step = 0.99 / max(max_ratio, 0.99)
        alpha = alpha + step * d_alpha
        coef = coef + step * d_coef
        lower_mult = lower_mult + step * d_lower
        upper_mult = upper_mult + step * d_upper
    beta = alpha[0] - alpha[1]
    dual_value = (
        beta @ y - epsilon * np.abs(beta).sum() - np.square(x.T @ beta).sum() / 2
    )
    primal_value = svr_objective(x, y, coef[0], coef[1:], c, epsilon)
    assert abs(primal_value - dual_value) <= 1e-6 * (
        dual_value + c
    ), "the exact solver itself did not converge"
    return coef[0], coef[1:], dual_value


def kernel_coordinates(kernel: np.ndarray) -> np.ndarray:
    """Return the exact feature map of all rows from their kernel with the training rows.

    The training rows must come first.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(kernel[: kernel.shape[1]])
    nonzero = eigenvalues > 1e-13 * eigenvalues.max()
    return kernel @ eigenvectors[:, nonzero] / np.sqrt(eigenvalues[nonzero])


def predict_svr(x, y, other_x, c: float, epsilon: float, degree: int = 1) -> np.ndarray:
    if degree > 1:
        kernel = (np.vstack([x, other_x]) @ x.T) ** degree
        x, other_x = np.split(kernel_coordinates(kernel), [len(x)])
    intercept, weights, _ = solve_svr_exact(x, y, c, epsilon)
    return intercept + other_x @ weights


def tfidf(corpus, texts, min_df: int) -> np.ndarray:
    """Return L2-normalised TF-IDF vectors of word 2- to 4-grams for ``texts``, fitted on ``corpus``."""
    strip_punctuation = dict.fromkeys(
        ord(char) for char in string.punctuation if char not in "'`"
    )

    def count_ngrams(text: str | None) -> Counter:
        words = re.findall(
            r"[^\W_]{2,}", (text or "").translate(strip_punctuation).lower()
        )
        spans = ((start, n) for n in (2, 3, 4) for start in range(len(words) - n + 1))
        return Counter(" ".join(words[start : start + n]) for start, n in spans)

    doc_freq = Counter(term for text in corpus for term in count_ngrams(text))
    vocabulary = [
        term for term in doc_freq if min_df <= doc_freq[term] <= 0.8 * len(corpus)
    ]
    idf = (
        np.log(
            (1 + len(corpus)) / (1 + np.array([doc_freq[term] for term in vocabulary]))
        )
        + 1
    )
    vectors = (
        np.array(
            [
                [counts[term] for term in vocabulary]
                for counts in map(count_ngrams, texts)
            ]
        )
        * idf
    )
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


_TOKEN_PATTERN = regex.compile(r"[\p{L}\p{N}_]+(?:'[\p{L}\p{N}_]+)?|\P{White_Space}")


def hashed_embedding(text: str | None, width: int = 1024, lengths=(1, 2)) -> np.ndarray:
    tokens = _TOKEN_PATTERN.findall(text.lower() if isinstance(text, str) else "")
    vector = np.zeros(width)
    for n in lengths:
        for start in range(len(tokens) - n + 1):
            digest = hashlib.md5(
                " ".join(tokens[start : start + n]).encode()
            ).hexdigest()
            vector[int(digest[:8], 16) % width] += 1 if digest[8] in "01234567" else -1
    return vector / max(np.linalg.norm(vector), 1e-12)


def predict_kernel_svr(x, y, other_x, c: float, epsilon, degree: int) -> np.ndarray:
    """Predict each column of ``y`` by solving the SVR dual with ADMM on the full kernel matrix."""
    rho = 0.5 / np.sqrt(c)
    inverse = np.linalg.inv((x @ x.T) ** degree + rho * np.eye(len(x)))
    inverse_row_sums = inverse.sum(axis=1, keepdims=True)
    z = np.zeros_like(y)
    u = np.zeros_like(y)
    for _ in range(5000):
        unconstrained = inverse @ (y + rho * (z - u))
        intercept = unconstrained.sum(axis=0) / inverse_row_sums.sum()
        dual = unconstrained - inverse_row_sums * intercept
        prev_z = z
        z = np.sign(dual + u) * np.clip(abs(dual + u) - epsilon / rho, 0, c)
        u += dual - z
        if max(abs(dual - z).max(), abs(prev_z - z).max()) < 1e-4 * c:
            return (other_x @ x.T) ** degree @ dual + intercept
    raise AssertionError("the exact solver itself did not converge")
