"""Minimal ONNX models with known outputs, manually serialized using the ONNX protobuf field numbers."""

from __future__ import annotations

import numpy as np

FLOAT, INT64 = 1, 7


def build_lookup_model(weights: np.ndarray, embeddings: np.ndarray) -> bytes:
    """Build a model that outputs the sum of unmasked token weights as logits and token embeddings as hidden states."""
    nodes = [
        _encode_node("Gather", ["weights", "input_ids"], "per_token"),
        _encode_node("Gather", ["embeddings", "input_ids"], "hidden"),
        _encode_node("CastLike", ["attention_mask", "weights"], "mask"),
        _encode_node("Unsqueeze", ["mask", "one"], "mask_row"),
        _encode_node("MatMul", ["mask_row", "per_token"], "summed"),
        _encode_node("Squeeze", ["summed", "one"], "logits"),
    ]
    initializers = {
        "weights": np.float32(weights),
        "embeddings": np.float32(embeddings),
        "one": np.array([1]),
    }
    inputs = [
        _encode_value_info(name, INT64, "n", "tokens")
        for name in ("input_ids", "attention_mask", "token_type_ids")
    ]
    outputs = [
        _encode_value_info("logits", FLOAT, "n", "labels"),
        _encode_value_info("hidden", FLOAT, "n", "tokens", "width"),
    ]
    return _encode_model(nodes, initializers, inputs, outputs)


def build_sentence_boundary_model() -> bytes:
    """Build a model that predicts a sentence boundary when a three-character window ends with a space."""
    nodes = [
        _encode_node("Transpose", ["windows"], "by_place"),
        _encode_node("Gather", ["by_place", "last"], "following"),
        _encode_node("Equal", ["following", "space"], "is_end"),
        _encode_node("CastLike", ["is_end", "real"], "probability"),
    ]
    initializers = {
        "last": np.array(2),
        "space": np.array(ord(" ")),
        "real": np.array(0, np.float32),
    }
    return _encode_model(
        nodes,
        initializers,
        [_encode_value_info("windows", INT64, "n", 3)],
        [_encode_value_info("probability", FLOAT, "n")],
    )


def _encode_field(field_number: int, *items: int | str | bytes) -> bytes:
    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    def encode_item(item: int | str | bytes) -> bytes:
        if isinstance(item, int):
            return encode_varint(field_number << 3) + encode_varint(item)
        data = item.encode() if isinstance(item, str) else item
        return encode_varint(field_number << 3 | 2) + encode_varint(len(data)) + data

    return b"".join(map(encode_item, items))


def _encode_node(op_type: str, inputs: list[str], output: str) -> bytes:
    return (
        _encode_field(1, *inputs) + _encode_field(2, output) + _encode_field(4, op_type)
    )


def _encode_value_info(name: str, elem_type: int, *shape: int | str) -> bytes:
    dimensions = _encode_field(
        1, *(_encode_field(1 if isinstance(size, int) else 2, size) for size in shape)
    )
    return _encode_field(1, name) + _encode_field(
        2, _encode_field(1, _encode_field(1, elem_type) + _encode_field(2, dimensions))
    )


def _encode_model(
    nodes: list[bytes],
    initializers: dict[str, np.ndarray],
    inputs: list[bytes],
    outputs: list[bytes],
) -> bytes:
    tensors = [
        _encode_field(1, *array.shape)
        + _encode_field(2, FLOAT if array.dtype == np.float32 else INT64)
        + _encode_field(8, name)
        + _encode_field(9, array.tobytes())
        for name, array in initializers.items()
    ]
    graph = (
        _encode_field(1, *nodes)
        + _encode_field(2, "test")
        + _encode_field(5, *tensors)
        + _encode_field(11, *inputs)
        + _encode_field(12, *outputs)
    )
    return (
        _encode_field(1, 8)
        + _encode_field(7, graph)
        + _encode_field(8, _encode_field(2, 15))
    )
