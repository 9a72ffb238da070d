"""Curate a text corpus for training language models. Nothing else in the library depends on this package.

``quality_rules``    filter documents with a learned list of threshold rules
``quality_model``    score documents with subword embeddings
``near_duplicates``  cluster near-duplicates using Order MinHash and sequence alignment
``repeats``          remove byte substrings that occur in an earlier document, using suffix sorting
``decontamination``  find benchmark items in the corpus using latent semantic retrieval
``secret_scan``      detect and mask credentials
``licenses``         detect licence notices with a suffix automaton
``mixing``           sample token blocks from the sources in target proportions
``chats``            drop logged conversations that are a prefix of a longer one, and render the rest
``warc``, ``fixity`` store pages as web archives, and locate corruption in a replica
``divergence``       compare word distributions across the sources of a language
``tokenization``     encode and decode byte-level BPE tokens, and track edits
``filter_audit``     report what filters remove under each ordering
``queries``          run each of these as a job over a directory of tables

Documents are rows with an integer ``doc_id`` and a ``text``; null text is treated as empty throughout.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
