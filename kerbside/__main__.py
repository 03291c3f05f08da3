from kerbside.cli import main

raise SystemExit(main())
