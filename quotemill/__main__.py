from quotemill.cli import main

raise SystemExit(main())
