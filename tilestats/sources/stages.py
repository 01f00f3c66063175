"""Stage completion markers that let a pipeline resume after an interruption."""

import hashlib
import json
import logging
from collections.abc import Callable

from tilestats.filesystem import Folder

log = logging.getLogger(__name__)


def run_stage(
    folder: Folder, output: str, inputs: list, build: Callable[[str], object]
) -> str:
    """Call ``build`` with the path of ``output``, unless the stage already completed with the same inputs.

    ``inputs`` holds the settings and file signatures that the output depends on. Returns their digest, which
    identifies this output in the inputs of downstream stages. On failure, the stage stays marked as unfinished.
    """
    digest = hashlib.sha256(json.dumps(inputs, sort_keys=True).encode()).hexdigest()
    marker_file = f"_{output}.json"
    finished_state = {"inputs": digest, "finished": True}
    if folder.read_json(marker_file) == finished_state and folder.exists(output):
        log.info("Reusing %s/%s", folder.path, output)
        return digest
    folder.write_json(marker_file, {"inputs": digest, "finished": False})
    build(f"{folder.path}/{output}")
    folder.write_json(marker_file, finished_state)
    return digest
