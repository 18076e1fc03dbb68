"""Executor-side helpers for running ONNX inference on batches of texts.

This module is shipped to the executors with each job, so it imports nothing else from the package. Executors
need ``onnxruntime`` and ``tokenizers``, which are imported lazily.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_WINDOWS_PER_RUN = 16_384


def load_session(model: bytes | str):
    """Create a single-threaded CPU inference session, since Spark already runs one task per core."""
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = options.inter_op_num_threads = 1
    return onnxruntime.InferenceSession(model, options, ["CPUExecutionProvider"])


def load_tokenizer(tokenizer_json: str, max_length: int | None):
    """Load a tokenizer with padding disabled and optional truncation to ``max_length`` tokens."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    if max_length:
        tokenizer.enable_truncation(max_length)
    return tokenizer


def word_piece_definition(tokens: Sequence[str], config: dict) -> str:
    """Build the JSON definition of a BERT WordPiece tokenizer, using each token's index in ``tokens`` as its ID."""
    from tokenizers import BertWordPieceTokenizer

    token_to_id = {token: index for index, token in enumerate(tokens)}
    options = {
        "lowercase": config.get("do_lower_case", True),
        "strip_accents": config.get("strip_accents"),
    }
    return BertWordPieceTokenizer(token_to_id, **options).to_str()


def classify(
    session, encodings: Sequence, batch_size: int, pad_id: int
) -> list[np.ndarray]:
    """Return the logits (the model's first output) for each encoded text."""
    output = session.get_outputs()[0].name
    results = {}
    for indices, feed in _padded_batches(encodings, batch_size, pad_id):
        results.update(zip(indices, _run_inference(session, output, feed)))
    return [results[index] for index in range(len(encodings))]


def embed(
    session, encodings: Sequence, batch_size: int, pad_id: int
) -> list[np.ndarray]:
    """Mean-pool the model's per-token output for each text, excluding padding tokens."""
    per_token_outputs = [
        output.name for output in session.get_outputs() if len(output.shape) == 3
    ]
    if not per_token_outputs:
        raise ValueError("the model has no per-token output to take embeddings from")
    results = {}
    for indices, feed in _padded_batches(encodings, batch_size, pad_id):
        mask = feed["attention_mask"][:, :, None]
        totals = (_run_inference(session, per_token_outputs[0], feed) * mask).sum(
            axis=1
        )
        results.update(zip(indices, totals / np.maximum(mask.sum(axis=1), 1)))
    return [results[index] for index in range(len(encodings))]


def mark_sentence_ends(
    session, texts: Sequence[str], candidates: str, threshold: float, mark: str
) -> list[str]:
    """Insert ``mark`` after each candidate character that the model classifies as a sentence boundary."""
    windows_input = session.get_inputs()[0]
    radius = windows_input.shape[1] // 2
    padding = "\0" * radius
    code_points = np.frombuffer(
        (padding + padding.join(texts) + padding + "\0").encode("utf-32-le"), np.uint32
    )
    candidate_positions = np.flatnonzero(
        np.isin(code_points, [ord(character) for character in candidates])
    )
    windows = sliding_window_view(code_points, 2 * radius + 1)
    is_end = np.zeros(len(candidate_positions), bool)
    for batch_start in range(0, len(candidate_positions), _WINDOWS_PER_RUN):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_RUN)
        feed = {
            windows_input.name: windows[candidate_positions[batch] - radius].astype(
                np.int64
            )
        }
        is_end[batch] = session.run(None, feed)[0].ravel() >= threshold
    sentence_ends = candidate_positions[is_end]
    marked = (
        np.insert(code_points, sentence_ends + 1, ord(mark))
        .tobytes()
        .decode("utf-32-le")
    )
    lengths = np.array([len(text) for text in texts], np.int64)
    stops = np.cumsum(lengths + radius)
    starts, stops = (
        bounds + np.searchsorted(sentence_ends, bounds)
        for bounds in (stops - lengths, stops)
    )
    return [marked[start:stop] for start, stop in zip(starts, stops)]


def _padded_batches(
    encodings: Sequence, batch_size: int, pad_id: int
) -> Iterator[tuple[list[int], dict]]:
    """Yield each batch's original indices and padded inputs, grouping texts by length to minimize padding."""
    indices_by_length = sorted(
        range(len(encodings)), key=lambda index: len(encodings[index])
    )
    for batch_start in range(0, len(indices_by_length), batch_size):
        indices = indices_by_length[batch_start : batch_start + batch_size]
        shape = (len(indices), max(len(encodings[indices[-1]]), 1))
        input_ids = np.full(shape, pad_id, np.int64)
        type_ids = np.zeros(shape, np.int64)
        mask = np.zeros(shape, np.int64)
        for row, index in enumerate(indices):
            encoding = encodings[index]
            token_slice = (row, slice(len(encoding)))
            input_ids[token_slice], type_ids[token_slice], mask[token_slice] = (
                encoding.ids,
                encoding.type_ids,
                1,
            )
        yield indices, {
            "input_ids": input_ids,
            "token_type_ids": type_ids,
            "attention_mask": mask,
        }


def _run_inference(session, output: str, feed: dict) -> np.ndarray:
    model_inputs = {tensor.name: feed[tensor.name] for tensor in session.get_inputs()}
    return session.run([output], model_inputs)[0].astype(np.float64)
