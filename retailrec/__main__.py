"""Entry point for ``python -m retailrec`` and ``spark-submit``."""

from retailrec.cli import main

raise SystemExit(main())
