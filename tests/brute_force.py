"""Brute-force reference implementations for results that cannot be expressed in SQL."""

import csv
import hashlib
import io
import re
import string
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

# Patterns matching HTML tags and remote image URLs.
TAG = "<.*?>"
IMAGE = r"""<img[^>]+src=["'](https?://[^"']+)["']"""

# Cell values treated as missing.
MISSING_MARKERS = (
    "|NA|N/A|n/a|NULL|null|None|NaN|nan|-NaN|-nan|<NA>|#NA|#N/A|#N/A N/A|"
    "1.#IND|-1.#IND|1.#QNAN|-1.#QNAN"
).split("|")

csv.field_size_limit(2**30)


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def scrub(content: bytes) -> str:
    return bytes(byte for byte in content if byte).decode("utf-8", "ignore")


def parse_csv_rows(content: bytes) -> list[list[str]]:
    """Parse CSV rows, skipping the header. Blank lines produce empty lists."""
    return list(csv.reader(io.StringIO(scrub(content), newline=None)))[1:]


def records(content: bytes) -> list[list[str]]:
    return [(cells + [""] * 6)[:6] for cells in parse_csv_rows(content) if cells]


def clean_and_featurize(cells: list[str], prefer_links: bool = False) -> tuple:
    def clean_cell(cell: str) -> str:
        links, (stripped, n_tags) = re.findall(IMAGE, cell), re.subn(TAG, "", cell)
        return " ".join(links) if links and (prefer_links or not n_tags) else stripped

    cells = [clean_cell(cell) for cell in cells]
    punct_ratios = [
        sum(map(cell.count, string.punctuation)) / max(len(cell), 1) for cell in cells
    ]
    return *cells, len(re.findall(r"https?://\S+", " ".join(cells))), sum(punct_ratios)


def cleaned_records(data_dir: str, prefer_links: bool = False) -> list[tuple]:
    files = table(data_dir, "mail_files")
    return [
        clean_and_featurize(cells, prefer_links)
        for file in files
        for cells in records(file["content"])
    ]


def plain(message: str | None) -> str:
    return re.sub(TAG, "", (message or "").replace("\0", ""))


def tokens(text: str) -> list[str]:
    text = text.lower()
    text = "".join(
        (
            (" `` " if prev_char.isspace() or prev_char in "([{<" else " '' ")
            if char == '"'
            else char
        )
        for prev_char, char in zip(" " + text, text)
    )
    for pattern in (
        r"[;@#$%&?!*()\[\]{}<>]",
        r"--|\.\.+",
        r"[,:](?![0-9])",
        r"(?<!\.)\.(?=\s|\Z)",
    ):
        text = re.sub(pattern, r" \g<0> ", text)
    result = []
    for word in text.split():
        suffix_match = re.fullmatch(r"(.*[^'])(n't|'s|'m|'d|'ll|'re|'ve|')", word)
        for part in suffix_match.groups() if suffix_match else [word]:
            is_contraction = part in (
                "cannot",
                "gonna",
                "gotta",
                "wanna",
                "gimme",
                "lemme",
            )
            result += [part[:3], part[3:]] if is_contraction else [part]
    return result


def words(text: str, stop_words: list[str]) -> list[str]:
    return [
        t
        for t in tokens(text)
        if string.punctuation.find(t) < 0 and t not in stop_words
    ]


def terms(text: str, max_words: int = 1) -> list[str]:
    unigrams = re.findall(r"\w\w+", text.lower())
    return unigrams + [
        f"{a} {b}" for a, b in zip(unigrams, unigrams[1:]) if max_words > 1
    ]


def draw(row_id: object) -> str:
    return hashlib.md5(f"42:{row_id}".encode()).hexdigest()


def expected_splits(n_rows: int) -> list[str]:
    n_train = 3 * n_rows // 5
    n_val = (n_rows - n_train) // 2
    return ["train"] * n_train + ["val"] * n_val + ["test"] * (n_rows - n_train - n_val)


class Corpus:
    """Labelled texts in train/val/test order, with their dense TF-IDF matrix."""

    def __init__(
        self, rows: list[tuple], min_df: int = 1, max_words: int = 1, train=None
    ):
        self.rows = rows
        self.ids, texts, labels = zip(*rows)
        self.signs = np.where(np.array(labels) == "spam", 1.0, -1.0)
        self.split = np.array(expected_splits(len(rows)))
        self.train = self.split == "train" if train is None else train
        term_freqs = [Counter(terms(text, max_words)) for text in texts]
        doc_freq = Counter(
            term
            for tf, is_train in zip(term_freqs, self.train)
            if is_train
            for term in tf
        )
        self.terms = sorted(term for term in doc_freq if doc_freq[term] >= min_df)
        term_index = {term: i for i, term in enumerate(self.terms)}
        matrix = np.zeros((len(rows), len(term_index)))
        for row, tf in zip(matrix, term_freqs):
            for term in tf.keys() & term_index.keys():
                row[term_index[term]] = tf[term]
        matrix *= (
            np.log(
                (1 + self.train.sum())
                / (1 + np.array([doc_freq[t] for t in self.terms]))
            )
            + 1
        )
        self.matrix = matrix / np.maximum(
            np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300
        )

    @classmethod
    def of_archive(cls, data_dir: str) -> "Corpus":
        mails = [
            mail
            for mail in table(data_dir, "mails")
            if mail["spam_ham"] in ("spam", "ham")
        ]
        rows = [
            (mail["mail_id"], plain(mail["message"]), mail["spam_ham"])
            for mail in mails
        ]
        return cls(sorted(rows, key=lambda row: draw(row[0])))

    @classmethod
    def of_exports(cls, data_dir: str) -> "Corpus":
        rows = [
            (cells[0], "" if cells[3] in MISSING_MARKERS else cells[3], cells[4])
            for cells in cleaned_records(data_dir)
            if cells[4] in ("spam", "ham")
        ]
        return cls(sorted(rows, key=lambda row: (draw(row[0]), *row[1:])))

    def is_right(self, scores: np.ndarray) -> np.ndarray:
        return (scores > 0) == (self.signs > 0)

    def naive_bayes(self) -> np.ndarray:
        """Return the spam log-odds for each row, minus a small tie-breaking margin."""
        log_odds = -1e-9
        for sign in (1, -1):
            class_mask = self.train & (self.signs == sign)
            smoothed = self.matrix[class_mask].sum(0) + 1
            log_odds += sign * (
                self.matrix @ np.log(smoothed / smoothed.sum())
                + np.log(class_mask.sum())
            )
        return log_odds

    def gated_report(self) -> list[tuple]:
        retrained = bool(
            self.is_right(self.naive_bayes())[self.split == "val"].mean() < 0.89
        )
        final_corpus = Corpus(self.rows, min_df=2, max_words=2) if retrained else self
        is_correct = final_corpus.is_right(final_corpus.naive_bayes())
        by_split = {
            split: is_correct[self.split == split] for split in ("train", "val", "test")
        }
        return [
            (
                split,
                len(correct),
                int(correct.sum()),
                float(correct.mean()),
                retrained,
                len(final_corpus.terms),
            )
            for split, correct in by_split.items()
        ]

    def kernel(self, name: str, gamma: str = "scale") -> np.ndarray:
        """Compute the kernel matrix between all rows and the training rows."""
        train = self.matrix[self.train]
        dot_products = self.matrix @ train.T
        sq_norms = (self.matrix**2).sum(1)
        gamma_value = 1 / train.shape[1] / (train.var() if gamma == "scale" else 1)
        if name == "rbf":
            return np.exp(
                -gamma_value
                * (sq_norms[:, None] + sq_norms[self.train] - 2 * dot_products)
            )
        return (gamma_value * dot_products) ** 3 if name == "poly" else dot_products

    def svm(self, kernel: np.ndarray, c: float = 1.0) -> tuple[np.ndarray, float]:
        """Fit an exact SVM by sequential minimal optimisation; return scores and dual objective."""
        gram = kernel[self.train]
        signs = self.signs[self.train]
        lower = np.minimum(0, c * signs)
        upper = np.maximum(0, c * signs)
        diagonal = np.diag(gram)
        dual = np.zeros(len(signs))
        gradient = signs.copy()
        while True:
            grad_up = np.where(dual < upper - 1e-12, gradient, -np.inf)
            grad_low = np.where(dual > lower + 1e-12, gradient, np.inf)
            i = grad_up.argmax()
            if grad_up[i] - grad_low.min() < 1e-3:
                intercept = (grad_up[i] + grad_low.min()) / 2
                return kernel @ dual + intercept, dual @ signs - dual @ gram @ dual / 2
            curvature = np.maximum(diagonal[i] + diagonal - 2 * gram[i], 1e-12)
            j = (np.maximum(grad_up[i] - grad_low, 0) ** 2 / curvature).argmax()
            step = min(
                upper[i] - dual[i],
                dual[j] - lower[j],
                (gradient[i] - gradient[j]) / curvature[j],
            )
            dual[[i, j]] += step, -step
            gradient -= step * (gram[i] - gram[j])


def cooccurrence_similarity_gap(
    sentences: list[list[str]], vectors: dict[str, list[float]]
) -> float:
    """Return the gap in mean cosine similarity between related and unrelated frequent words.

    Two words are related if they co-occur in far more mails than expected by chance.
    """
    word_sets = [set(sentence) for sentence in sentences]
    doc_freq = Counter(word for words_in_mail in word_sets for word in words_in_mail)
    frequent_words = [word for word, n in doc_freq.items() if n >= len(word_sets) / 100]
    doc_term = np.array(
        [[word in word_set for word in frequent_words] for word_set in word_sets],
        dtype=float,
    )
    related = doc_term.T @ doc_term > 5 * np.outer(
        doc_term.sum(0), doc_term.sum(0)
    ) / len(word_sets)
    centred = np.array([vectors[word] for word in frequent_words])
    centred -= centred.mean(0)
    centred /= np.linalg.norm(centred, axis=1, keepdims=True)
    cosines = centred @ centred.T
    pair_mask = np.triu(np.ones_like(related), 1)
    return cosines[pair_mask & related].mean() - cosines[pair_mask & ~related].mean()
