"""Statistics operators: zero-filled stratified counts over the entity hierarchy
and regions, prevalence, data quality, rates, net survival, release comparison
and caller-supplied statistics."""
