from stockyard.cli import main

raise SystemExit(main())
