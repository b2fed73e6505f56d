"""Ready-to-run analyses: the shared ``Workspace`` chain and one job
function per analysis, each taking ``(spark, folder)``. Reference SQL for the
analyses SQL can state lives in ``sql/``."""
