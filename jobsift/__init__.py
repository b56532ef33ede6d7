"""jobsift: Spark-native triage, label curation and classification of job postings.

The package is organised by role:

* ``sources``   -- declared schemas, table readers and writers;
* ``functions`` -- keyword lists and Column expressions for text rules;
* ``operators`` -- DataFrame -> DataFrame building blocks (enrichment,
  triage, label curation, reports, ranking, approximate counting);
* ``ml``        -- TF-IDF features, cross-validation, classifiers and bundles;
* ``streaming`` -- Structured Streaming jobs for arriving postings and labels;
* ``plans``     -- the named queries and batch jobs built from the above.
"""

__version__ = "0.1.0"
