"""The files of a tokenised corpus in training order, and a reader that needs no session.

A folder holds ``shard-NNNNNN.bin`` files of little-endian token ids with no header. Every sequence
takes the same number of bytes, so the place of a slot is plain arithmetic. ``manifest.json`` is
written last: a folder without it is unfinished.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import groupby

import numpy as np
from pyarrow.fs import FileSystem

from scanlake.llm.feistel import FeistelPermutation
from scanlake.sources.raw_files import new_file

MANIFEST_FILE = "manifest.json"


@dataclass(frozen=True)
class ShardLayout:
    """All that a reader must know about a folder of shards."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    separator_id: int
    key: str

    @property
    def n_sequences(self) -> int:
        """The number of slots."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        """The number of files; all but the last are full."""
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The bytes from one sequence to the next."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    def save(self, folder: str) -> None:
        """Write the manifest, which marks the folder as finished."""
        with new_file(folder, MANIFEST_FILE) as file:
            file.write(json.dumps(asdict(self), indent=2).encode())

    @classmethod
    def load(cls, folder: str) -> ShardLayout:
        """Read the manifest of a finished folder, given as an absolute path or a URI."""
        files, root = FileSystem.from_uri(folder)
        with files.open_input_stream(f"{root}/{MANIFEST_FILE}") as file:
            return cls(**json.loads(file.read()))


def shard_name(shard: int) -> str:
    """The file name of a shard."""
    return f"shard-{shard:06d}.bin"


def read_sequences(
    folder: str, first_slot: int = 0, step: int = 1
) -> Iterator[np.ndarray]:
    """The sequences in training order. To resume, pass the number that were already read.

    Of ``step`` readers that share the work, each adds its own number to ``first_slot``. Their
    number may change when training resumes.
    """
    if first_slot < 0 or step < 1:
        raise ValueError("first_slot must not be negative, and step must be positive")
    layout = ShardLayout.load(folder)
    return _read_slots(folder, layout, range(first_slot, layout.n_sequences, step))


def read_tokens(folder: str, start: int, n_tokens: int) -> np.ndarray:
    """A span of the stream as it was before the shuffle, such as one document of the index."""
    layout = ShardLayout.load(folder)
    if not 0 <= start < start + n_tokens <= layout.n_tokens:
        raise ValueError(
            f"The span is empty or leaves the stream of {layout.n_tokens} tokens"
        )
    first, skipped = divmod(start, layout.sequence_length)
    sequences = np.arange(first, (start + n_tokens - 1) // layout.sequence_length + 1)
    slots = (
        FeistelPermutation(layout.n_sequences, layout.key).forward(sequences).tolist()
    )
    return np.concatenate(list(_read_slots(folder, layout, slots)))[
        skipped : skipped + n_tokens
    ]


def _read_slots(
    folder: str, layout: ShardLayout, slots: Iterable[int]
) -> Iterator[np.ndarray]:
    files, root = FileSystem.from_uri(folder)
    for shard, its_slots in groupby(
        slots, lambda slot: slot // layout.sequences_per_shard
    ):
        with files.open_input_file(f"{root}/{shard_name(shard)}") as file:
            for slot in its_slots:
                offset = slot % layout.sequences_per_shard * layout.stride
                if offset + layout.stride > file.size():
                    raise OSError(f"{shard_name(shard)} in {folder} is cut short")
                yield np.frombuffer(file.read_at(layout.stride, offset), layout.dtype)
