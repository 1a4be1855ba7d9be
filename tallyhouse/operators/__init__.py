"""DataFrame operators: cleaning, enrichment, marts, analyses, figures and checks."""
