"""Naive reference implementations of the library's logic, for a single value or a small matrix."""

import hashlib
import json
import math
import string
import unicodedata
from collections import Counter

import numpy as np

SYMBOLS = "()[]{}\"'`‘’“”«»;!%|©®…–—"
SUFFIX_RULES = [("s", ""), ("ies", "y")] + [
    (old, new) for old in ("es", "ed", "ing") for new in ("", "e")
]


def strip_markup(text):
    """Remove HTML markup. Raise ValueError on an unterminated comment, script or attribute quote."""
    plain_text, i = "", 0
    while i < len(text):
        rest = text[i + 1 :]
        first_char = rest[1:2] if rest.startswith(("/", "!", "?")) else rest[:1]
        if text.startswith("<!--", i):
            i = text.index("-->", i + 4) + 3
        elif text.lower().startswith(("<script>", "<script "), i):
            i = text.lower().index("</script>", i) + 9
        elif (
            text[i] == "<"
            and first_char.isascii()
            and first_char.isalpha()
            and (end := _find_tag_end(text, i))
        ):
            i = end
        else:
            plain_text, i = plain_text + text[i], i + 1
    return plain_text


def _find_tag_end(text, i):
    while i < len(text) and text[i] != ">":
        if text[i] in "'\"" and text[:i].rstrip().endswith("="):
            i = text.index(text[i], i + 1)
        i += 1
    return i + 1 if i < len(text) else None


def tokenize(text):
    delimited, i = "", 0
    while i < len(text):
        character, rest = text[i], text[i + 1 :]
        run = character * (1 + len(rest) - len(rest.lstrip(character)))
        segment = run if character in "-.," else character
        is_separate_token = (
            len(segment) > 1
            or segment in SYMBOLS
            or (segment == "," and not rest.startswith(tuple(string.digits)))
            or (segment == ":" and not rest.startswith("//"))
            or (segment == "?" and not rest[:1].strip())
            or (segment == "." and not rest.strip())
        )
        if is_separate_token:
            delimited += f" {segment} "
        else:
            delimited += segment + " " * (unicodedata.category(segment) == "Sc")
        i += len(segment)
    return delimited.split()


def lemma(token, lexicon):
    def apply_rules(words):
        return {
            w.removesuffix(old) + new
            for w in words
            for old, new in SUFFIX_RULES
            if w.endswith(old)
        }

    irregular_bases = {base for form, base in lexicon.irregular_verbs if form == token}
    candidates = irregular_bases or apply_rules({token})
    known_verbs = (candidates | {token}) & lexicon.verbs
    while candidates and not known_verbs and not irregular_bases:
        candidates = apply_rules(candidates)
        known_verbs = candidates & lexicon.verbs
    return min(known_verbs, key=lambda verb: (len(verb), verb), default=token)


def normalize(text, lexicon):
    tokens = [
        t
        for t in tokenize(text.lower())
        if t[0] == "-" or t[0] not in string.punctuation
    ]
    lemmas = [lemma(token, lexicon) for token in tokens]
    return [word for word in lemmas if word not in lexicon.stop_words]


def parse_request(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        request = json.loads(payload, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return "malformed", None
    if not isinstance(request, dict):
        return "malformed", None
    question = request.get("question")
    return ("ok", question) if isinstance(question, str) else ("no_question", None)


def most_frequent(item_lists, k):
    counts = Counter(item for items in item_lists for item in items)
    return sorted(sorted(counts, key=lambda item: (-counts[item], item))[:k])


def id_hash(number, seed=0):
    return hashlib.md5(f"{seed}:{number}".encode()).hexdigest()


def held_out_ids(ids):
    distinct_ids = sorted(set(ids), key=id_hash)
    return set(distinct_ids[: math.ceil(len(distinct_ids) / 5)])


def count_matrix(documents, terms):
    index = {term: i for i, term in enumerate(terms)}
    counts = np.zeros((len(documents), len(terms)))
    for row, document in enumerate(documents):
        for term in document:
            if term in index:
                counts[row, index[term]] += 1
    return counts


def fit_idf(documents, terms):
    doc_freq = (count_matrix(documents, terms) > 0).sum(axis=0)
    return np.log((1 + len(documents)) / (1 + doc_freq)) + 1


def tfidf(documents, terms, idf):
    weighted = count_matrix(documents, terms) * idf
    norms = np.linalg.norm(weighted, axis=1, keepdims=True)
    return weighted / np.where(norms > 0, norms, 1)


def predict_probabilities(features, parameters):
    return 1 / (1 + np.exp(-(features @ parameters[:-1] + parameters[-1])))


def log_loss(features, labels, parameters):
    probabilities = predict_probabilities(features, parameters)
    return -np.log(
        np.maximum(np.where(labels, probabilities, 1 - probabilities), 1e-15)
    ).mean()


def objective(features, labels, parameters, c=1.0):
    margins = features @ parameters[:-1] + parameters[-1]
    losses = np.logaddexp(0, np.where(labels, -margins, margins))
    return c * losses.sum() + parameters[:-1] @ parameters[:-1] / 2


def fit_logistic_regression(features, labels, c=1.0):
    """Fit L2-regularized logistic regression with damped Newton steps and return the weights and intercept."""
    parameters = np.zeros(features.shape[1] + 1)
    if labels.all() or not labels.any():
        parameters[-1] = np.inf if labels.any() else -np.inf
        return parameters
    design_matrix = np.column_stack([features, np.ones(len(features))])
    penalty = np.append(np.ones(features.shape[1]), 0.0)
    for _ in range(100):
        probabilities = predict_probabilities(features, parameters)
        gradient = c * (probabilities - labels) @ design_matrix + penalty * parameters
        if np.abs(gradient).max() < 1e-6:
            return parameters
        curvature = c * probabilities * (1 - probabilities)
        step = _solve(
            lambda v: (curvature * (design_matrix @ v)) @ design_matrix + penalty * v,
            gradient,
        )
        current_loss = objective(features, labels, parameters, c)
        while objective(features, labels, parameters - step, c) > current_loss * (
            1 + 1e-12
        ):
            step /= 2
        parameters = parameters - step
    raise AssertionError("Newton's method did not converge")


def _solve(matvec, rhs):
    """Solve a linear system by conjugate gradients, to avoid materializing the Hessian for 10,000 terms."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while residual @ residual > 1e-4 * (rhs @ rhs):
        product = matvec(direction)
        step_size = residual @ residual / (direction @ product)
        solution = solution + step_size * direction
        next_residual = residual - step_size * product
        direction = (
            next_residual
            + next_residual @ next_residual / (residual @ residual) * direction
        )
        residual = next_residual
    return solution
