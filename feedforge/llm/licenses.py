"""License detection using SPDX templates compiled into a single word-level automaton.

Template text outside markup is required: the same words must appear in the same order, ignoring
case and punctuation. `<<beginOptional>> ... <<endOptional>>` marks an optional region and can be
nested. `<<var;name="...";match="...">>` marks a replaceable region: `.+` or `.*` is a wildcard for
any number of words, and `one|the other` matches one of the listed alternatives.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedforge.llm import arrays
from feedforge.llm.frames import (
    pack_passthrough_columns,
    sanitize_text,
    unpack_passthrough_columns,
)
from feedforge.llm.license_templates import TEMPLATES

_ANY_WORD, _OTHER_WORD = -1, 0
_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "template": pa.int32(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_SCAN_RESULT_SCHEMA = (
    "n_words LONG, matches ARRAY<STRUCT<label STRING, template INT, start LONG, end LONG>>,"
    " coverage DOUBLE"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    max_replaced_words: int | None = None,
) -> DataFrame:
    """Add `n_words`, `matches` and `coverage` (the fraction of words matched), without a shuffle.

    `templates` are (label, markup) pairs, each with at least two required words. A match contains
    the `label`, the `template` index, and the word offsets `start` and `end` (exclusive). The
    longest match is reported for each template and start position, ordered by start; matches may
    overlap. Text is split on non-alphanumeric ASCII characters. Null or empty texts have no words
    and no matches. Duplicate rows are preserved.

    Wildcards are non-greedy: they stop as soon as the following text completes the template, so a
    match does not extend to a later occurrence of that text. If `max_replaced_words` is set, they
    match greedily up to that many words instead.
    """
    automaton = TemplateAutomaton(templates, max_replaced_words)
    scan_udf = arrays.text_udf(automaton.scan, _SCAN_RESULT_SCHEMA)
    scanned = docs.select(
        pack_passthrough_columns(docs.columns), scan_udf(sanitize_text()).alias("found")
    )
    return unpack_passthrough_columns(
        scanned.select("row", "found.*"), "n_words", "matches", "coverage"
    )


class TemplateAutomaton:
    """An NFA without epsilon transitions. State 0 is the start state for all templates.

    Each template word is a state, with a transition from every state in which the preceding text
    can end. An unbounded wildcard is a single state with a self-loop on any word.
    """

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        max_replaced_words: int | None = None,
    ):
        self._labels = [label for label, _ in templates]
        self._max_replaced_words = max_replaced_words
        self._numbers = {b"": _OTHER_WORD}
        self._moves: list[dict[int, list[int]]] = [{}]
        self._accepts: dict[int, int] = {}
        self._inner_loops: list[set[int]] = []
        for template_id, (_, markup) in enumerate(templates):
            self._inner_loops.append(set())
            self._accepts |= dict.fromkeys(self._add_template(markup), template_id)
            self._inner_loops[template_id].difference_update(self._accepts)
        start_transitions = [
            (word_id, state)
            for word_id, states in self._moves[0].items()
            for state in states
        ]
        if any(
            state in self._accepts
            for state in [0, *(state for _, state in start_transitions)]
        ):
            raise ValueError("a template needs at least two mandatory words")
        if _ANY_WORD in self._moves[0]:
            raise ValueError("a template can't begin with a freely replaceable region")
        self._openings = {
            (word_id, next_id)
            for word_id, state in start_transitions
            for next_id in self._moves[state]
        }

    def scan(self, texts: pa.Array) -> pa.Array:
        """Scan texts, running the automaton only where a word bigram could start a template."""
        tokens = arrays.split_words(texts, arrays.NOT_ALPHANUMERIC)
        lengths = tokens.value_lengths().to_numpy().astype(np.int64)
        vocab_indices = pc.index_in(
            tokens.flatten(), pa.array(list(self._numbers), pa.binary())
        )
        word_ids = vocab_indices.fill_null(_OTHER_WORD).to_numpy()
        offsets = arrays.lengths_to_offsets(lengths)
        starts = np.flatnonzero(np.isin(word_ids[:-1], list(self._moves[0])))
        start_bigrams = [
            word_id << 32 | next_id & 2**32 - 1 for word_id, next_id in self._openings
        ]
        high_bits = word_ids[starts].astype(np.int64) << 32
        starts = starts[
            np.isin(high_bits | word_ids[starts + 1], start_bigrams)
            | np.isin(high_bits | 2**32 - 1, start_bigrams)
        ]
        matches = [[] for _ in texts]
        covered = np.zeros(len(word_ids), bool)
        for start, text_index in zip(
            starts, np.searchsorted(offsets, starts, "right") - 1
        ):
            position = start - offsets[text_index]
            for template_id, length in sorted(
                dict(self._run(word_ids[start : offsets[text_index + 1]])).items()
            ):
                matches[text_index].append(
                    (
                        self._labels[template_id],
                        template_id,
                        position,
                        position + length,
                    )
                )
                covered[start : start + length] = True
        covered_counts = np.diff(np.searchsorted(np.flatnonzero(covered), offsets))
        return arrays.struct_array(
            n_words=lengths,
            matches=pa.array(matches, pa.list_(_MATCH_TYPE)),
            coverage=covered_counts / np.maximum(lengths, 1),
        )

    def _run(self, word_ids: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield (template index, length) for each accepted prefix of `word_ids`, shortest first."""
        states = {0}
        for length, word_id in enumerate(word_ids, 1):
            states = {
                next_state
                for state in states
                for symbol in (int(word_id), _ANY_WORD)
                for next_state in self._moves[state].get(symbol, ())
            }
            if not states:
                return
            for state in states & self._accepts.keys():
                yield self._accepts[state], length
                states -= self._inner_loops[self._accepts[state]]

    def _add_template(self, markup: str) -> set[int]:
        """Compile a template into the automaton and return its accepting states."""
        end_states, optional_stack = {0}, []
        for i, part in enumerate(re.split(r"<<(.*?)>>", markup, flags=re.DOTALL)):
            if i % 2 == 0:
                end_states = self._add_wording(end_states, part)
            elif part.startswith("beginOptional"):
                optional_stack.append(end_states)
            elif part == "endOptional" and optional_stack:
                end_states = end_states | optional_stack.pop()
            elif var_match := re.fullmatch(r'var;.*match="(.*?)".*', part, re.DOTALL):
                end_states = self._add_replaceable(end_states, var_match[1])
            else:
                raise ValueError(f"unexpected markup <<{part}>>")
        if optional_stack:
            raise ValueError("an optional region is not closed")
        return end_states

    def _add_wording(self, end_states: set[int], text: str) -> set[int]:
        for word in arrays.split_words(pa.array([text]), arrays.NOT_ALPHANUMERIC)[
            0
        ].as_py():
            end_states = self._add_state(
                end_states, self._numbers.setdefault(word, len(self._numbers))
            )
        return end_states

    def _add_replaceable(self, end_states: set[int], pattern: str) -> set[int]:
        if pattern not in (".+", ".*"):
            if re.search(r"[\\()\[\]{}*+?]", pattern):
                raise ValueError(
                    f"a match is .+, .* or a choice of wordings, not {pattern}"
                )
            return set().union(
                *(
                    self._add_wording(end_states, choice)
                    for choice in pattern.split("|")
                )
            )
        exit_states = set(end_states) if pattern == ".*" else set()
        if self._max_replaced_words is None:
            (loop_state,) = self._add_state(end_states, _ANY_WORD)
            self._moves[loop_state][_ANY_WORD] = [loop_state]
            self._inner_loops[-1].add(loop_state)
            return exit_states | {loop_state}
        for _ in range(self._max_replaced_words):
            end_states = self._add_state(end_states, _ANY_WORD)
            exit_states |= end_states
        return exit_states

    def _add_state(self, sources: set[int], word_id: int) -> set[int]:
        state = len(self._moves)
        self._moves.append({})
        for source in sources:
            self._moves[source].setdefault(word_id, []).append(state)
        return {state}
