"""PII detection and masking using patterns and a skip-chain conditional random field (CRF).

Patterns detect PII with a recognisable format. The CRF adds names, secrets and identifying numbers,
which can be recognised only from context, often at a single mention: after "Dr. Okafor", a bare
"Okafor" pages later is also a name. Skip edges between similar tokens propagate that evidence.

Only candidate tokens become CRF nodes: those near a cue word, the parts of a personal e-mail
address, all tokens similar to these, and their neighbours. All other tokens are treated as ordinary
text. Each text is tagged independently, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from rainledger.llm.batches import split_batches
from rainledger.llm.personal_examples import generate_annotated_examples
from rainledger.llm.personal_patterns import Span, find_pattern_spans
from rainledger.llm.skip_chain import CHAIN, SKIP, Graph, SkipChainCrf

LABELS = ("text", "name", "secret", "number")

# Context words that tend to precede PII, grouped by role.
_CUE_WORDS = {
    "title": "dr frau herr madame miss mme monsieur mr mrs ms prof señor señora sir sr sra",
    "greeting": "dear hello",
    "naming": "author contact name signed surname",
    "closing": "regards sincerely",
    "secret": "access_token api_key apikey bearer key passwd password pwd secret secret_key token",
    "number": "account call fax iban mobile passport phone ssn tel telephone",
}
_CUE_ROLES = {
    word: role for role, words in _CUE_WORDS.items() for word in words.split()
}
_CUE_WINDOW = 3
_CUE_PATTERN = rf"@|\b(?i:{'|'.join(_CUE_ROLES)})\b"
_TOKEN_RE = re.compile(r"(\w+(?:[-./+]\w+)*)")
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "stop": pa.int64()})
)


def detect_pii_spans(text: Column | str, tagger: SkipChainCrf | None = None) -> Column:
    """Return the PII spans in the full text as an array of (kind, start, stop), in code points.

    Pattern matches come first, then the tagger's spans, each ordered by kind and start. A null or
    empty text has no spans. The result does not depend on other rows.
    """
    tagger = tagger or default_tagger()

    @F.arrow_udf("array<struct<kind string, start bigint, stop bigint>>")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array(list(_find_spans(texts, tagger)), _SPANS_TYPE)

    return find(F.make_valid_utf8(text))


def mask_pii(text: Column | str, tagger: SkipChainCrf | None = None) -> Column:
    """Replace each span from :func:`detect_pii_spans` with a placeholder such as ``<EMAIL>``.

    Overlapping spans are merged into one placeholder with the first span's kind. Nulls are preserved.
    """
    tagger = tagger or default_tagger()

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        row_spans = list(_find_spans(texts, tagger))
        masked = [
            _mask_spans(texts[row].as_py(), spans)
            for row, spans in enumerate(row_spans)
            if spans
        ]
        has_pii = pa.array(map(bool, row_spans), pa.bool_())
        return pc.replace_with_mask(texts, has_pii, pa.array(masked, texts.type))

    return mask(F.make_valid_utf8(text))


def fit_tagger(examples: Iterable[tuple[str, Sequence[Span]]]) -> SkipChainCrf:
    """Train on texts annotated with name, secret and number spans. The examples must fit in memory."""
    graphs, labels = [], []
    for text, spans in examples:
        text_graph = _TextGraph(text, find_pattern_spans(text))
        graphs.append(text_graph.graph)
        for start, _ in text_graph.places:
            kinds = [span.kind for span in spans if span.start <= start < span.stop]
            labels.append(LABELS.index(kinds[0]) if kinds else 0)
    return SkipChainCrf.fit(Graph.union(graphs), labels, len(LABELS))


@cache
def default_tagger() -> SkipChainCrf:
    return fit_tagger(generate_annotated_examples())


class _TextGraph:
    """The CRF ``graph`` over one text's candidate tokens, with their character offsets in ``places``."""

    def __init__(self, text: str, pattern_spans: Sequence[Span]):
        parts = _TOKEN_RE.split(text)
        self._gaps, self._words = parts[::2], parts[1::2]
        self._vocabulary = set(self._words)
        self._mailbox_names = _mailbox_names(text, pattern_spans)
        offsets = np.cumsum(list(map(len, parts)))
        starts, stops = offsets[:-1:2], offsets[1::2]
        self._free = np.ones(len(starts), bool)
        for span in pattern_spans:
            first = np.searchsorted(stops, span.start, "right")
            end = np.searchsorted(starts, span.stop)
            self._free[first:end] = False

        tokens = sorted(self._variables())
        self.places = [(int(starts[token]), int(stops[token])) for token in tokens]
        self.graph = Graph([self._features(token) for token in tokens])
        last_seen: dict[str, int] = {}
        for node, token in enumerate(tokens):
            if node and tokens[node - 1] == token - 1 and self._gaps[token] == " ":
                self.graph.edges.append((node - 1, node, CHAIN))
            # Link each mention to the previous one, which connects them without an edge per pair.
            if key := _mention_key(self._words[token]):
                if key in last_seen:
                    self.graph.edges.append((last_seen[key], node, SKIP))
                last_seen[key] = node

    def spans(self, labels: Sequence[int]) -> list[Span]:
        """Merge chained tokens with the same PII label into spans, ordered by kind and start."""
        chained_nodes = {dst for _, dst, kind in self.graph.edges if kind == CHAIN}
        runs: list[list[int]] = []
        for node, (label, (start, stop)) in enumerate(zip(labels, self.places)):
            if label and node in chained_nodes and labels[node - 1] == label:
                runs[-1][2] = stop
            elif label:
                runs.append([label, start, stop])
        return [Span(LABELS[label], start, stop) for label, start, stop in sorted(runs)]

    def _variables(self) -> set[int]:
        words, num_words = self._words, len(self._words)
        cues = {word for word in self._vocabulary if word.lower() in _CUE_ROLES}
        mention_keys = {
            word: key for word in self._vocabulary if (key := _mention_key(word))
        }
        mentions, candidates = defaultdict(list), set()
        for token, word in enumerate(words):
            if word in cues:
                candidates.update(
                    range(token + 1, min(token + 1 + _CUE_WINDOW, num_words))
                )
            elif word in mention_keys:
                mentions[mention_keys[word]].append(token)
        candidate_keys = self._mailbox_names | {
            mention_keys.get(words[token]) for token in candidates
        }
        for token in [
            token for key in candidate_keys for token in mentions.get(key, ())
        ]:
            candidates.update(range(max(token - 1, 0), min(token + 2, num_words)))
        return {token for token in candidates if self._free[token]}

    def _features(self, token: int) -> list[str]:
        word = self._words[token]
        if word.lower() in _CUE_ROLES:
            return ["any", "cue"]
        shape = _word_shape(word)
        gap = _classify_gap(self._gaps[token]) if token else "stop"
        features = ["any", shape, f"{shape} after {gap}"]
        for distance in range(1, min(_CUE_WINDOW, token) + 1):
            if role := _CUE_ROLES.get(self._words[token - distance].lower()):
                features.append(f"{shape} after {gap}, {distance} from {role}")
            if _classify_gap(self._gaps[token - distance + 1]) in ("stop", "other"):
                break
        if not word.islower() and word.isalpha():
            if word.lower() in self._vocabulary:
                features.append("also in lower case")
            if word.lower() in self._mailbox_names:
                features.append(f"{shape} in a mailbox")
        return features


def _find_spans(texts: pa.Array, tagger: SkipChainCrf) -> Iterator[list[Span]]:
    for chunk in split_batches([pa.record_batch([texts], ["text"])]):
        column = chunk["text"]
        row_spans: list[list[Span]] = [[] for _ in range(len(column))]
        for row in _find_matching_rows(column, "[0-9@]"):
            row_spans[row] = find_pattern_spans(column[row].as_py())
        text_graphs = {
            row: _TextGraph(column[row].as_py(), row_spans[row])
            for row in _find_matching_rows(column, _CUE_PATTERN)
        }
        graph = Graph.union([text_graph.graph for text_graph in text_graphs.values()])
        labels = iter(tagger.marginals(graph).argmax(axis=1).tolist())
        for row, text_graph in text_graphs.items():
            row_spans[row] += text_graph.spans(
                [next(labels) for _ in text_graph.places]
            )
        yield from row_spans


def _find_matching_rows(texts: pa.Array, pattern: str) -> list[int]:
    return pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist()


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.stop)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.stop)
    return "".join([*parts, text[cursor:]])


def _mailbox_names(text: str, pattern_spans: Sequence[Span]) -> set[str]:
    """Extract the names from multi-word e-mail local parts such as ``first.last``."""
    mailboxes = (
        text[start:stop].partition("@")[0]
        for kind, start, stop in pattern_spans
        if kind == "email"
    )
    name_lists = (re.findall("[a-z]{2,}", mailbox.lower()) for mailbox in mailboxes)
    return {name for names in name_lists if len(names) > 1 for name in names}


def _mention_key(word: str) -> str | None:
    """Normalise a mention to lower-case alphanumerics. Return None for short, lower-case or cue words."""
    if (
        len(word) < 3
        or (word.islower() and word.isalpha())
        or word.lower() in _CUE_ROLES
    ):
        return None
    return "".join(filter(str.isalnum, word.lower()))


def _word_shape(word: str) -> str:
    num_digits = sum(map(str.isdigit, word))
    if not num_digits:
        return (
            "capitals"
            if word.isupper()
            else "capitalised" if word[0].isupper() else "lower"
        )
    if any(map(str.isalpha, word)):
        return "short code" if len(word) < 6 else "code"
    return (
        "few digits"
        if num_digits < 3
        else "some digits" if num_digits < 7 else "many digits"
    )


def _classify_gap(gap: str) -> str:
    separator = gap.strip(" \t\"'()")
    if not separator:
        return "space"
    return {":": "colon", "=": "colon", ",": "comma", ".": "stop", "": "stop"}.get(
        separator.strip(), "other"
    )
