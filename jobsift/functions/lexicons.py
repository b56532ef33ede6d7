"""Keyword lists used by the triage, label-correction and feature rules.

Every list is matched as plain lower-case substrings (no word boundaries),
each term counting at most once per text.  The lists, their order and their
spelling are part of the rule definitions: changing one changes scores,
pools, corrected labels and model features.
"""

from __future__ import annotations

# Industry names that mark a posting as clearly biotech / life science
# (matched against the posting's rolled-up job industry names).
STRONG_BIO_INDUSTRY_TERMS = (
    "biotechnology research",
    "biotechnology",
    "pharmaceutical manufacturing",
    "medical equipment manufacturing",
    "medical device",
    "research services",
    "medical and diagnostic laboratories",
)

# Broader, weaker industry signals (job industry names).
WEAK_BIO_INDUSTRY_TERMS = (
    "hospitals and health care",
    "medical practices",
    "public health",
    "veterinary services",
    "chemical manufacturing",
    "higher education",
)

# Biotech / domain terms in the job text (title, description, skills).
BIO_JOB_TERMS = (
    "bioinformatics",
    "computational biology",
    "genomics",
    "genomic",
    "rna-seq",
    "single-cell",
    "sequencing",
    "biomarker",
    "drug discovery",
    "target discovery",
    "protein design",
    "protein engineering",
    "molecular modeling",
    "cheminformatics",
    "computational chemistry",
    "therapeutics",
    "oncology",
    "clinical trial",
    "clinical research",
    "real world evidence",
    "real-world evidence",
    "rwe",
    "qsp",
    "pharmacometrics",
    "biostatistics",
    "pharmacovigilance",
    "gmp",
    "cmc",
    "biomanufacturing",
    "diagnostics",
    "ivd",
)

# Computational / data / AI terms in the job text.
COMPUTATIONAL_JOB_TERMS = (
    "machine learning",
    "deep learning",
    "artificial intelligence",
    "generative ai",
    "large language model",
    "llm",
    "data science",
    "data scientist",
    "data engineer",
    "bioinformatics",
    "computational biology",
    "statistical programming",
    "statistical programmer",
    "biostatistician",
    "biostatistics",
    "informatics",
    "predictive modeling",
    "modeling",
    "modelling",
    "python",
    "r programming",
    "sas",
    "pytorch",
    "tensorflow",
    "clinical data",
    "real world data",
    "real-world data",
    "rwe",
    "pharmacometrics",
    "qsp",
)

# Strong computational signals in the title alone.
STRONG_TITLE_TERMS = (
    "bioinformatics",
    "computational biologist",
    "computational biology",
    "data scientist",
    "machine learning",
    "statistical programmer",
    "biostatistician",
    "biostatistics",
    "data engineer",
    "clinical data",
    "rwe",
    "real world evidence",
    "qsp",
    "pharmacometrics",
    "computational chemist",
    "cheminformatics",
    "informatics",
    "biomarker",
    "genomics",
)

# Company-level biotech terms (company description, industries, specialities).
COMPANY_BIO_TERMS = (
    "biotechnology",
    "biotech",
    "pharmaceutical",
    "pharma",
    "biopharma",
    "life sciences",
    "life science",
    "oncology",
    "therapeutics",
    "drug discovery",
    "clinical research",
    "medical device",
    "diagnostics",
    "genomics",
    "biostatistics",
)

# Company-level computational terms.
COMPANY_COMPUTATIONAL_TERMS = (
    "artificial intelligence",
    "machine learning",
    "data science",
    "data analytics",
    "ai/ml",
    "big data",
    "data engineering",
    "predictive analytics",
)

# Titles that are obvious false positives for the candidate pools.  The
# title is not padded, so " rn " only matches inside a title.
EXCLUDE_TITLE_TERMS = (
    "retail",
    "store manager",
    "assistant manager",
    "operations assistant manager",
    "front end",
    "deli associate",
    "barista",
    "cake decorator",
    "cashier",
    "warehouse",
    "material handler",
    "customer service",
    "sales associate",
    "sales representative",
    "account executive",
    "driver",
    "maintenance",
    "mechanic",
    "pharmacy technician",
    "pharmacist",
    "registered nurse",
    " rn ",
    "lpn",
    "licensed practical nurse",
    "medical assistant",
    "dental assistant",
    "patient care technician",
    "patient care coordinator",
    "phlebotomist",
    "occupational therapist",
    "physical therapist",
    "cyber threat",
    "osint",
)

# Label correction: evidence in padded title + description that protects a
# Core label.
STRONG_CORE_TERMS = (
    "bioinformatic", "computational biology", "data scientist",
    "machine learning", "deep learning", "artificial intelligence",
    "biostatistic", "statistical programmer", "sas programmer",
    "clinical data manager", "clinical data management",
    "clinical data scientist", "clinical informatics",
    "rwe", "real world evidence", "real-world evidence",
    "heor", "outcomes research", "claims data",
    "qsp", "pharmacometrics", "pk/pd",
    "genomics", "omics", "rna-seq", "single-cell",
    "computational chemistry", "cheminformatics",
    "drug discovery", "protein design", "molecular modeling",
    "model development", "predictive modeling",
)

# Label correction: business / admin / operations titles (padded title).
BUSINESS_TITLE_TERMS = (
    "accounting", "tax", "finance", "financial", "fp&a",
    "hr ", "human resources", "talent management", "recruitment",
    "revenue operations", "sales operations", "commercial operations",
    "export supply", "supply operations", "procurement",
    "enterprise resources planning", "erp",
    "project manager", "program manager",
    "operations manager", "operations analyst",
    "operations specialist",
    "administrative", "assistant",
)

# Label correction: patient-care / service / technician titles (padded title).
EXCLUDE_ROLE_TITLE_TERMS = (
    "biomedical technician", "medical assistant",
    "pharmacy technician", "nurse", "physician", "dentist",
    "packer", "machine operator", "warehouse", "driver",
    "security", "maintenance", "pest control", "electrician",
)

# Structured features of the AI-integration model (padded model text).
AI_ML_TERMS = (
    "machine learning", "deep learning", "artificial intelligence",
    "generative ai", "large language model", "llm", "neural network",
    "natural language processing", "nlp", "computer vision",
    "reinforcement learning", "transformer", "gpt", "bert",
    "random forest", "gradient boosting", "xgboost",
    "convolutional neural", "recurrent neural", "gan",
    "diffusion model", "fine-tuning", "pre-trained",
    "foundation model", "rag", "retrieval augmented",
)

DATA_SCIENCE_TERMS = (
    "data science", "data scientist", "data engineer", "data engineering",
    "data analytics", "data analysis", "predictive modeling",
    "statistical modeling", "statistical analysis", "bayesian",
    "regression", "classification", "clustering", "dimensionality reduction",
    "feature engineering", "model development", "model validation",
    "a/b testing", "hypothesis testing", "causal inference",
)

COMPUTATIONAL_BIO_TERMS = (
    "bioinformatics", "computational biology", "genomics", "proteomics",
    "transcriptomics", "metabolomics", "single-cell", "rna-seq",
    "whole genome", "exome", "variant calling", "pathway analysis",
    "molecular dynamics", "molecular modeling", "docking",
    "computational chemistry", "cheminformatics", "qsar",
    "systems biology", "network biology", "structural biology",
    "protein structure prediction", "alphafold",
)

BIOTECH_DOMAIN_TERMS = (
    "drug discovery", "target identification", "lead optimization",
    "clinical trial", "clinical data", "pharmacovigilance",
    "biostatistics", "biostatistician", "statistical programming",
    "pharmacometrics", "qsp", "pk/pd", "pharmacokinetics",
    "real world evidence", "real-world evidence", "rwe", "heor",
    "biomarker", "companion diagnostic", "precision medicine",
    "cell therapy", "gene therapy", "crispr", "antibody",
    "protein engineering", "biologics",
)

TOOLS_FRAMEWORK_TERMS = (
    "python", "r programming", "sas", "stata",
    "pytorch", "tensorflow", "keras", "scikit-learn", "sklearn",
    "pandas", "numpy", "scipy", "spark", "hadoop",
    "aws", "azure", "gcp", "docker", "kubernetes",
    "sql", "nosql", "mongodb", "snowflake", "databricks",
    "tableau", "power bi", "jupyter",
)

# Names and order of the six structured features; a saved integration model
# records this list and loading checks it.
STRUCTURED_FEATURE_NAMES = (
    "ai_ml_term_count",
    "data_science_term_count",
    "comp_bio_term_count",
    "biotech_domain_term_count",
    "tools_framework_count",
    "total_computational_signals",
)

# Domain pre-filter: industry ids of Biotechnology Research (12),
# Biotechnology (3238) and Pharmaceutical Manufacturing (15).
DOMAIN_INDUSTRY_IDS = (12, 3238, 15)

# Domain pre-filter keywords, matched case-insensitively as substrings of
# title + ' ' + description.
DOMAIN_KEYWORDS = (
    "biotech", "genomic", "crispr", "gene therapy", "cell therapy",
    "bioinformatic", "synthetic biology", "biomanufacturing",
    "molecular biology", "life science", "pharma", "clinical trial",
    "biopharma", "proteomic", "multi-omic", "rna therapeutic", "mrna",
    "nucleic acid", "drug discovery", "biologics", "gmp", "genome editing",
)

# Relevance labels in report order, and the AI-integration levels.
RELEVANCE_LABELS = ("Core", "Adjacent", "Company-context only", "Exclude")
INTEGRATION_LEVELS = ("None", "Low", "Moderate", "High")

# Review-flag values that mean "no human review pending" (compared after
# lower-casing and stripping; null also passes).
NO_REVIEW_FLAGS = ("no", "false", "0", "0.0", "nan", "none", "")
