"""SentencePiece segmentation lattice with Viterbi and N-best path search."""

import heapq
import itertools
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from duebook.llm.batches import to_byte_buffer

DEFAULT_MODEL = "piece_bpe_32k.model"
_FALLBACK_PENALTY = 10


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces as bytes, their log probabilities and a trie for matching them in text.

    ``steps`` holds the sorted trie transitions, encoded as ``256 * state + byte``. Transition ``i`` leads to state
    ``i + 1`` and completes piece ``step_ids[i]`` (-1 if none). ``joined[256 * a + b]`` is true if byte ``b`` can
    follow byte ``a`` within a piece or character.
    """

    pieces: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    steps: np.ndarray
    step_ids: np.ndarray
    joined: np.ndarray


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a SentencePiece model, defaulting to the 32,000-piece model in ``TOKENIZER_DIR``.

    Unigram scores are used as is. BPE models store merge ranks, which are not additive, so their pieces are
    assigned Zipf probabilities by rank. Out-of-vocabulary characters fall back to byte pieces, or to one unknown
    id per byte if the model has no byte pieces.
    """
    model = sentencepiece.SentencePieceProcessor(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    pieces = []
    byte_ids = np.full(256, model.unk_id())
    piece_to_id = {}
    for piece_id in range(len(model)):
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            pieces.append(bytes.fromhex(piece[3:5]))
            byte_ids[pieces[-1][0]] = piece_id
        elif (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
        ):
            pieces.append(model.decode([piece_id]).encode())
        else:
            pieces.append(piece.replace("▁", " ").encode())
            piece_to_id[pieces[-1]] = piece_id
    ids = list(piece_to_id.values())
    piece_scores = np.array([model.get_score(piece_id) for piece_id in ids])
    if (piece_scores == piece_scores.round()).all():
        zipf_weights = 1 / np.arange(1, len(ids) + 1)
        piece_scores = np.log(zipf_weights / zipf_weights.sum())
    # float32 scores sum exactly in float64, so rounding error does not affect ties.
    scores = np.full(len(pieces), piece_scores.min() - _FALLBACK_PENALTY, np.float32)
    scores[ids] = piece_scores
    return Vocabulary(
        pieces,
        scores.astype(np.float64),
        byte_ids,
        *_build_trie(piece_to_id),
        _joined_bytes(piece_to_id)
    )


def _build_trie(piece_to_id: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    prefixes = {
        piece[:length] for piece in piece_to_id for length in range(1, len(piece) + 1)
    }
    prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
    states = {prefix: state for state, prefix in enumerate([b"", *prefixes])}
    transitions = [256 * states[prefix[:-1]] + prefix[-1] for prefix in prefixes]
    return np.array(transitions, np.int32), np.array(
        [piece_to_id.get(prefix, -1) for prefix in prefixes], np.int32
    )


def _joined_bytes(pieces) -> np.ndarray:
    is_joined = np.arange(2**16) & 0xC0 == 0x80
    is_joined[
        [
            256 * first + second
            for piece in pieces
            for first, second in itertools.pairwise(piece)
        ]
    ] = True
    return is_joined


class Lattice:
    """Segmentation lattices for a batch of text runs, scored in a single forward Viterbi pass.

    Node ``i`` is the position after byte ``i - 1`` of the concatenated runs, and node 0 is the shared start node.
    For run ``r``, ``ids[id_offsets[r]:id_offsets[r + 1]]`` is the best segmentation, ``scores[r]`` is its score
    and ``margins[r]`` is its margin over the second best.
    """

    def __init__(self, vocabulary: Vocabulary, runs: pa.Array):
        data, offsets = to_byte_buffer(runs)
        sources, targets, ids, layer_offsets = _build_layered_edges(
            vocabulary, data, offsets.astype(np.int32)
        )
        forward_scores = np.concatenate([[0], np.full(len(data), -np.inf)])
        path_scores = vocabulary.scores[ids]
        for start, end in itertools.pairwise(layer_offsets):
            path_scores[start:end] += forward_scores[sources[start:end]]
            np.maximum.at(forward_scores, targets[start:end], path_scores[start:end])
        losses = np.subtract(forward_scores[targets], path_scores, out=path_scores)

        edges = np.arange(len(ids), dtype=np.int32)
        best_edges = np.zeros(len(forward_scores), np.int32)
        np.maximum.at(best_edges, targets, edges * (losses == 0))
        path = _backtrack(offsets[1:], sources, best_edges)
        node_margins = np.full(len(forward_scores), np.inf)
        np.minimum.at(
            node_margins,
            targets,
            np.where(best_edges[targets] == edges, np.inf, losses),
        )

        self.ids = ids[best_edges[path]]
        self.id_offsets = np.searchsorted(path, offsets, side="right")
        self.scores = forward_scores[offsets[1:]]
        self.margins = np.minimum.reduceat(node_margins[path], self.id_offsets[:-1])
        first_edges = np.full(len(forward_scores), len(ids), np.int32)
        np.minimum.at(first_edges, targets, edges)
        self._graph = [
            memoryview(array)
            for array in (
                offsets[1:],
                first_edges,
                np.bincount(targets),
                sources,
                ids,
                losses,
            )
        ]

    def best_paths(
        self, runs: Sequence[int]
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield all segmentations of a sequence of runs, best first, as (score loss vs. the best, ids per run).

        Uses backward A* search from the last node. Forward scores are an exact heuristic, so edge losses are exact
        and no partial path is expanded unnecessarily. Ties are broken in LIFO order, which completes one path at
        a time regardless of how many are tied.
        """
        last_nodes, first_edges, edge_counts, sources, ids, losses = self._graph
        tiebreaker = itertools.count(step=-1)
        heap = [(0.0, next(tiebreaker), len(runs), 0, None)]
        while heap:
            loss, _, run_idx, node, tail = heapq.heappop(heap)
            if node == 0 and run_idx == 0:
                segments = [[] for _ in runs]
                while tail:
                    run_idx, piece_id, tail = tail
                    segments[run_idx].append(piece_id)
                yield loss, segments
                continue
            if node == 0:
                run_idx, node = run_idx - 1, last_nodes[runs[run_idx - 1]]
            for edge in range(first_edges[node], first_edges[node] + edge_counts[node]):
                heapq.heappush(
                    heap,
                    (
                        loss + losses[edge],
                        next(tiebreaker),
                        run_idx,
                        sources[edge],
                        (run_idx, ids[edge], tail),
                    ),
                )


def _build_layered_edges(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> tuple:
    """Return each edge's source node, target node and piece id, plus the layer offsets.

    A layer contains the edges that end at the same byte offset within their runs.
    """
    starts, ends, ids = _find_edges(
        vocabulary, data, np.repeat(offsets[1:], np.diff(offsets))
    )
    run_starts = np.repeat(offsets[:-1], np.diff(offsets))[starts]
    depths = ends - run_starts
    order = np.argsort(depths.astype(np.int64) << 32 | ends, kind="stable")
    layer_offsets = np.cumsum(np.bincount(depths)).tolist()
    return (
        np.where(starts == run_starts, 0, starts)[order],
        ends[order],
        ids[order],
        layer_offsets,
    )


def _find_edges(
    vocabulary: Vocabulary, data: np.ndarray, run_ends: np.ndarray
) -> np.ndarray:
    """Return the start, end and id of every piece in the runs, using a vectorized trie walk from all byte offsets."""
    char_indices = np.cumsum(data & 0xC0 != 0x80, dtype=np.int32)
    has_piece = np.zeros(len(data) + 1, bool)
    edges = []
    starts = np.arange(len(data), dtype=np.int32)
    states = np.zeros(len(data), np.int32)
    length = 0
    while starts.size:
        steps = (
            pc.index_in(
                256 * states + data[starts + length], pa.array(vocabulary.steps)
            )
            .fill_null(-1)
            .to_numpy()
        )
        in_trie = steps >= 0
        ids = vocabulary.step_ids[steps]
        length = length + 1
        matched = np.flatnonzero(in_trie & (ids >= 0))
        active = np.flatnonzero(in_trie & (starts + length < run_ends[starts]))
        match_starts = starts[matched]
        edges.append(np.stack([match_starts, match_starts + length, ids[matched]]))
        has_piece[
            char_indices[
                match_starts[
                    char_indices[match_starts]
                    == char_indices[match_starts + length - 1]
                ]
            ]
        ] = True
        starts, states = starts[active], steps[active] + 1
    fallback = np.flatnonzero(~has_piece[char_indices])
    return np.hstack(
        [
            *edges,
            np.stack(
                [fallback, fallback + 1, vocabulary.byte_ids[data[fallback]]],
                dtype=np.int32,
            ),
        ]
    )


def _backtrack(
    nodes: np.ndarray, sources: np.ndarray, best_edges: np.ndarray
) -> np.ndarray:
    """Return the nodes on the best paths ending at ``nodes``, in ascending order."""
    visited = np.zeros(len(best_edges), bool)
    while nodes.size:
        visited[nodes] = True
        nodes = sources[best_edges[nodes]]
        nodes = nodes[nodes > 0]
    return np.flatnonzero(visited)
