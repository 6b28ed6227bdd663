"""Storage paths for the pipeline's layers."""

from dataclasses import asdict, dataclass, fields
from itertools import permutations
from pathlib import PurePosixPath
from posixpath import abspath

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Folders:
    raw: str
    bronze: str
    # Separate from batch Bronze: the streaming file sink keeps a metadata log, and readers ignore files not in it.
    streamed_bronze: str
    silver: str
    gold: str
    models: str
    checkpoints: str
    archive: str
    releases: str

    def __post_init__(self) -> None:
        """Reject nested paths, since overwriting a layer replaces everything in its directory."""
        for (inner_name, inner_path), (outer_name, outer_path) in permutations(
            asdict(self).items(), 2
        ):
            is_overwritten = outer_name not in ("raw", "releases")
            if is_overwritten and PurePosixPath(abspath(inner_path)).is_relative_to(
                abspath(outer_path)
            ):
                raise ValueError(
                    f"The {inner_name} folder {inner_path} must not lie in the {outer_name} folder {outer_path}"
                )

    @classmethod
    def under(cls, root: str, **overrides: str) -> "Folders":
        """Default each path to a subdirectory of `root`, unless it is set in `overrides`."""
        return cls(
            **{field.name: f"{root}/{field.name}" for field in fields(cls)} | overrides
        )
