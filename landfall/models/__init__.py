"""Record linkage, estimation and predictive models."""
