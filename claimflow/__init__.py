"""claimflow: Spark jobs that turn raw claim-event logs into analytics-ready tables.

The package is a library of ``DataFrame -> DataFrame`` operators shared by batch jobs and
Structured Streaming, plus job functions that read the raw tables under a root folder and
return the finished result:

* ``sources``    reading tables, partitioned message logs and stored files; writing sinks.
* ``functions``  column-expression helpers (URL, file-type, time, id and error rules).
* ``operators``  generic relational operators: deduplication, collapse, upsert, filters.
* ``plans``      the pipelines: status feed, project feed, entities, forms, attachments,
                 retries, documents, audits and monitoring.
* ``streaming``  the same pipelines driven by ``readStream`` with checkpointed state.
"""

from claimflow.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
