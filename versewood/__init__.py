"""Classify song lyrics by genre with random forests, on Spark tables and streams.

The packages build on each other in this order:

* ``functions``: column expressions.
* ``sources``: reading and writing tables, CSV files and versioned outputs.
* ``model``: the classifier and model persistence.
* ``operators``: DataFrame transformations.
* ``jobs`` and ``streaming``: end-to-end jobs that read from and write to storage.
* ``plans``: predefined queries over a directory of song tables.
"""

from versewood.model.classifier import Classifier
from versewood.model.store import load_model, save_model
from versewood.operators.answers import classify, classify_texts
from versewood.operators.training import fit
from versewood.settings import Settings

__all__ = [
    "Classifier",
    "Settings",
    "classify",
    "classify_texts",
    "fit",
    "load_model",
    "save_model",
]
