from retail_mart.cli import main

raise SystemExit(main())
