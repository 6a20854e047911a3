"""Later jobs use the training table and the model that earlier ones stored."""

import os
import shutil
import tempfile

from marketlens import jobs
from marketlens.sources import sinks, storage
from tests.conftest import data_root


def test_published_sentiment_is_replaced(spark):
    root = data_root("sf0.001")
    path = f"{storage.shared_store(spark, root)}/sentiment"
    first = jobs.refresh_sentiment(spark, root)
    again = jobs.refresh_sentiment(spark, root)
    published = sinks.read_replaced(spark, path)
    assert first.inputFiles() != again.inputFiles() and published.inputFiles() == again.inputFiles()
    assert sorted(published.collect()) == sorted(first.collect())
