from earnlens.cli import main

raise SystemExit(main())
