"""``python -m ledgerline <job> ...`` runs the batch and streaming jobs; see :mod:`ledgerline.plans.jobs`."""

from ledgerline.plans.jobs import main

if __name__ == "__main__":
    main()
