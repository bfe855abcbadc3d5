"""DataFrame-to-DataFrame transformations. Each accepts batch input; the
silver, aggregate and anomaly transforms also accept streaming input."""
