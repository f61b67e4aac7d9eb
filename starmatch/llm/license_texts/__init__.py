"""Full published texts of the long licenses, including appendices, stored as one file per SPDX identifier."""

from importlib.resources import files

LONG_LICENSE_TEXTS = sorted(
    (file.name.removesuffix(".txt"), file.read_text("utf-8"))
    for file in files(__name__).iterdir()
    if file.name.endswith(".txt")
)
