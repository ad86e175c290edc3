"""DataFrame operators over canonical transfers, address sets, graphs and tags.

* ``filters``   - row filters (small, coinbase, block reward, prefix, dates).
* ``addresses`` - transfer legs and address-set algebra.
* ``stats``     - per-address statistics and top-k rankings.
* ``classify``  - the rule-based address classifier.
* ``daily``     - per-day reports.
* ``graph``     - the payment graph and its iterative algorithms.
* ``joins``     - joins that stay balanced when one key holds many rows.
* ``quality``   - export data-quality checks.
* ``tags``      - outside address tags.
* ``sketches``  - approximate statistics.
* ``model``     - the address-kind model.
"""
